"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa

from shelfrank.llm.corpus import MAX_DOC_ID

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "part",
    "key",
    "range",
    "result",
    "own_name",
    "given",
    "groups",
    "cut",
    "weight",
    "_salt",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "Two words",
    "é漢字😀 x y\x00z",
    "<s> <|endoftext|> it's",
]


def create_documents_df(spark, texts, ids=None, partitions=3, **columns):
    """Create a documents DataFrame that includes ``CONFLICTING_COLUMNS``. IDs start at 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    data = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    data |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    extra_columns = {
        name: pa.array(
            [f"{name}{row_idx}" for row_idx in range(len(texts))], pa.string()
        )
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(data | extra_columns)).repartition(partitions)


def collect_in_input_order(result_df):
    """Collect rows in :func:`create_documents_df` input order, asserting that the conflicting columns are unchanged."""
    rows = sorted(
        result_df.toArrow().to_pylist(),
        key=lambda row: int(row["part"].removeprefix("part")),
    )
    assert all(
        row[name] == f"{name}{row_idx}"
        for row_idx, row in enumerate(rows)
        for name in CONFLICTING_COLUMNS
    )
    return rows


class TextGenerator:
    """Generate random texts from a vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed, vocabulary=2000):
        self.random = random.Random(seed)
        lengths = (self.random.randint(2, 11) for _ in range(vocabulary))
        self.words = [
            "".join(self.random.choices("etaoinshrdlué", k=length))
            for length in lengths
        ]
        self.weights = [1 / rank for rank in range(3, vocabulary + 3)]

    def line(self, length):
        return " ".join(self.random.choices(self.words, self.weights, k=length))

    def edited(self, text, num_edits):
        """Return the text after ``num_edits`` random word insertions, substitutions or deletions."""
        words = text.split(" ")
        for _ in range(num_edits):
            position = self.random.randrange(len(words))
            edit_type = self.random.randrange(3)
            words[position : position + (edit_type > 0)] = (
                [self.random.choice(self.words)]
                if edit_type < 2 or len(words) < 2
                else []
            )
        return " ".join(words)

    def families(self, lengths, num_variants, max_edits_fn):
        """Generate ``num_variants`` near-duplicates of one base text per length, and return them all shuffled."""
        base_texts = [
            base for length in lengths for base in [self.line(length)] * num_variants
        ]
        texts = [
            self.edited(base, self.random.randint(0, max_edits_fn(base.count(" "))))
            for base in base_texts
        ]
        return self.random.sample(texts, len(texts))


def split_words(text, lower=False):
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def build_shingle_set(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    """Return the index pairs of all non-empty sets with a Jaccard similarity of at least ``threshold``."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    non_empty = [(idx, elements) for idx, elements in enumerate(sets) if elements]
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(non_empty, 2)
    )
    return [
        (i, j)
        for i, j, overlap, total_size in pairs
        if overlap * denominator >= (total_size - overlap) * numerator
    ]


def find_component_roots(num_nodes, pairs):
    roots = list(range(num_nodes))
    for left, right in pairs:
        low, high = sorted([roots[left], roots[right]])
        if low < high:
            roots = [low if root == high else root for root in roots]
    return roots


def add_null_and_duplicate_ids(texts):
    """Return texts and IDs with two rows appended: the first text with a null ID, and a duplicate of the first row."""
    return [*texts, texts[0], texts[0]], [
        *range(-3, len(texts) - 4),
        MAX_DOC_ID - 1,
        None,
        -3,
    ]
