"""Small synthetic corpora and a reference whitespace tokenizer."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ba de ki lo mu na pe ri so tu vé wö".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept group key size weight rank shard start end digest anchor version ids copy copies "
    "component n_words n_bytes row place target count"
).split()
# Synthetic edge cases: null and empty text, whitespace, multibyte characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "  one\ttwo \n",
    "É é x y\x1c\x85z",
    "\x00 nul\x00",
    "漢字と😀 ▁marks▁ <s></s> a \n <|endoftext|> it's 12,5%",
]


def words_of(text):
    return WORD_PATTERN.findall(text or "")


def generate_text(seed, n_words):
    """Generate random words, varied enough that different seeds do not share a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def assign_doc_ids(texts):
    """Return ``(doc_id, text)`` rows with shuffled IDs, including negative and 64-bit values."""
    doc_ids = [(i - 3) * 3_000_000_007 for i in range(len(texts))]
    random.Random(0).shuffle(doc_ids)
    return list(zip(doc_ids, texts))


def documents(spark, rows, **column_overrides):
    """Create a DataFrame from ``(doc_id, text)`` rows, with null metadata and conflicting columns."""
    doc_ids, texts = zip(*rows) if rows else ((), ())
    string_columns = {
        "text": texts,
        "lang": [None] * len(rows),
        "source": [None] * len(rows),
    }
    string_columns |= {
        name: ["extra"] * len(rows) for name in CONFLICTING_COLUMNS
    } | column_overrides
    arrays = {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64()), **arrays})
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def read_sample_rows(input_dir, table_name="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(
        input_dir / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))
