"""Small test corpora. All text in this module is synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from sightline.workspace import stage

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"block content count digest document file fingerprint hits ids kept label position row score seed".split(),
    *"shard size text_hash tokens words".split(),
    "a.b c",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "two words",
    "It's  we'll\tTHEY'RE 'tis ''s x'll.\n\n  end  ",
    "e\u0301 É İstanbul ΟΔΟΣ ǅ ß ẞ Ѐё Привет, МИР",
    "no\u00a0break \u2003 wide\u3000 \u0085 x\u00a0 y \x1c \x1f z\u200b \u180e ",
    "漢字かな交じり文 한국어 नमस्ते ١٢٣ ½ Ⅷ 12345",
    "👩\u200d👩\u200d👧 🙂🙂 \U0010ffff \x00\x01 a\x00",
    "<|endoftext|>a <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "=" * 300 + "a" * 301 + "-" * 77,
]


def generate_text(seed, num_words):
    """Generate deterministic pseudo-words with punctuation and line breaks."""
    rng = Random(seed)
    syllables = [
        "ba",
        "ko",
        "ri",
        "mu",
        "sel",
        "tan",
        "vo",
        "ne",
        "lu",
        "dai",
        "ö",
        "pre",
    ]
    suffixes = [""] * 12 + [",", ".", ".\n"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(suffixes)
        for _ in range(num_words)
    )


def make_edge_case_rows():
    """Build rows covering edge-case texts, a text longer than one slice, duplicate rows, a duplicate id and null ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (-(2**63), generate_text("long", 330_000))]
    rows += [(50, generate_text(1, 30))] * 3 + [
        (51, generate_text(2, 30)),
        (51, generate_text(3, 30)),
    ]
    return [*rows, (None, generate_text(2, 30)), (None, "none")]


def make_documents_df(spark, rows, **extra_columns):
    """Stage (doc_id, text) rows as a DataFrame, adding columns whose names collide with operators' internal columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    conflicting_columns = {
        name: pa.array(([None, name] * len(ids))[: len(ids)], pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return stage(
        spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(3),
        "documents",
    )


def read_fixture_rows(folder, table_name="documents", *columns):
    """Read a test data table as a list of tuples, selecting (doc_id, text) by default."""
    table = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
