"""Tests for listing directory entries by glob pattern."""

from unittest.mock import patch

from shelfrank.storage.files import StoragePath


def test_glob_preserves_special_characters_in_file_names(spark, tmp_path):
    names = ["a b.csv", "one,two", "line\nbreak", "100%", "day=2024-02-09"]
    for name in names:
        (tmp_path / name).touch()
    directory = StoragePath(spark, str(tmp_path))
    assert sorted(directory.matching("*")) == sorted(names)
    assert list(directory.matching("*.csv")) == ["a b.csv"]


def test_glob_without_matches_is_empty(spark, tmp_path):
    directory = StoragePath(spark, str(tmp_path))
    assert list(directory.matching("*")) == list(directory.matching("absent")) == []
    assert list(directory.child("absent").matching("*")) == []


def test_py4j_call_count_does_not_grow_with_file_count(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"export-{i}").touch()
    directory = StoragePath(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(client, "send_command", wraps=client.send_command) as send_spy:
        assert len(list(directory.matching("*"))) == 300
    method_calls = [
        call for call in send_spy.call_args_list if call.args[0].startswith("c\n")
    ]
    assert 0 < len(method_calls) < 10
