"""Small input tables covering edge cases. All text, users and corrupt records are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordcast.sources.tables import SCHEMAS

STOP_WORDS = [".", "של", "The", "never-seen", "two words"]
WORDS = [
    *(
        ",",
        "a",
        "b",
        "ab",
        "abc",
        "abd",
        "B",
        "c",
        "cat",
        "cot",
        "coat",
        "ילד",
        "קטן",
        "רץ",
    ),
    *('ד"ר', '"x', "'y", "back\\slash", "no\u00a0break", "line\u2028sep", "next\u0085"),
    *("יֶלֶד", "ילד\u200f", "\u200f", "שֶׁל", "the", "\u00e9", "e\u0301", "\u00c9"),
    *(
        "\uff5e",
        "\U0001f600",
        "\U0001f600b",
        "\x01ctl",
        "<unk>",
        "NaN",
        "null",
        "*",
        "z" * 300,
    ),
]
UNKNOWN_WORDS = [
    *("ac", "abcd", "ca", "cut", "\U0001f601"),
    *("z" * 299, "z" * 150 + "y" + "z" * 149, "qqqq"),
]
EDGE_CASE_CORPUS_LINES = [
    # Missing, extra and padded fields.
    *(None, "", " \t ", "ngram\tyear\tmatch_count\tvolume_count"),
    *(
        "a b c\t2000\t5",
        "a b c\t2000\t5\t",
        "a b c\t2000\t5\t4\t3",
        "\t a b c\t2000\t5\t1 \x1a",
    ),
    # Irregular whitespace, and too few or too many words.
    *("a  b \x0b c \t2000\t5\t1", "a b\t2000\t5\t1"),
    *("a b c d\t2000\t5\t1", "a\u00a0b c\t2000\t5\t1"),
    # Malformed or extreme years and volume counts.
    *(
        "a b c\t\t5\tx",
        "a b c\t199\t1\t1",
        "a b c\t0007\t1\t1",
        "a b c\t9999\t1\t99999999999",
    ),
    # Malformed or unusually formatted match counts.
    *(f"a b c\t2000\t{count}\t1" for count in ("five", " 5", "5.0", "\u0665", "+5")),
    *(
        f"a b c\t2000\t{count}\t1"
        for count in ("0000000000007", "2147483648", "5\u2028")
    ),
    # Repeated words, and counts that are zero, negative or very large.
    *("a a a\t1999\t200\t1", "nil nil nil\t2000\t0\t1", "minus a b\t2000\t-9\t1"),
    *("a b minus\t2001\t-1\t1", "a b zero\t2001\t0\t1", "zero a b\t2001\t1\t1"),
    *(
        ". . .\t2000\t2147483647\t1",
        ". של a\t2000\t2147483647\t1",
        "rare1 rare2 <unk>\t1990\t1\t1",
    ),
    # A path that leads into a cycle.
    *(
        f"{words}\t1990\t9\t1"
        for words in ("p q r", "q r s", "r s t", "s t r", "t r s")
    ),
]
EDGE_CASE_STAGE_LINES = [
    *(None, "", "no tab here", "total words:\t42", "a b\t1, 2, 3", "a b c d\t1, 2, 3"),
    *(
        "x y z\t1, 2",
        "x y z\t1, 2, 3, 4, 5",
        "x y z\tnull, 1, 2, 3",
        "x y z\t1, 2, 3\t",
    ),
    *(
        "x y z\t1,,3",
        "x y z\t1, 2, 3,",
        "x y z\t1.0, 2, 3",
        "x y z\t9223372036854775808, 2, 3",
    ),
    *(" x  y z \t +14 ,010,5 ", "x y z\t9, 99, 99", "x y z\t42, 11, 9, 999"),
    *("big big big\t" + ", ".join(["9223372036854775807"] * n) for n in (3, 4)),
]
EDGE_CASE_MODEL_LINES = [
    *(
        None,
        "",
        "a b c",
        "a b c\t0.25\t",
        "a b c 0.25",
        "a b c extra\t0.5",
        "a b q\t1.0E-5",
    ),
    *(
        "a b r\tNaN",
        "a b s\tInfinity",
        "a b t\tnull",
        "a b u\t1e999",
        "a b v\t0x1p3",
        "a b w\t1d",
    ),
    *("a b x\t-0.0", "a b m\t0.0", "a b y\t-0.5", "B a x\t+.5"),
    # These two lines sort in opposite orders by code point and by UTF-16 code unit.
    *("\uff5e a b\t1", "\U0001f600 a b\t1"),
]
START_TIME = datetime(2024, 3, 11, 22, tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a Spark schema string and rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write each input table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return all tables: random rows over a small adversarial vocabulary, plus the edge cases above."""
    rng = random.Random(seed)
    vocabulary = WORDS + STOP_WORDS[:3]
    weights = [1 / (rank + 2) for rank in range(len(vocabulary))]

    def make_text(n_words: int, typo_rate: float = 0.0) -> str:
        words = rng.choices(vocabulary, weights, k=n_words)
        return " ".join(
            rng.choice(UNKNOWN_WORDS) if rng.random() < typo_rate else w for w in words
        )

    def make_corpus_line(counts: list[int]) -> str:
        year = rng.choice([1850, 1989, 1990, 1993, 1997, 2008, 2011])
        return f"{make_text(3)}\t{year}\t{rng.choice(counts)}\t1"

    def pick_collection() -> str | None:
        return rng.choice(["fiction", "fiction", "Fiction", "a/b=c", "", None])

    def make_stage_line() -> tuple[str, str]:
        counts = rng.choices([-1, 0, 1, 2, 5, 5, 9, 2**33], k=rng.choice([3, 4]))
        counts = ", ".join(map(str, sorted(counts, reverse=True)))
        stage_dir = rng.choice(["context", "target"])
        return stage_dir, f"{' '.join(rng.choices(WORDS[:4], k=3))}\t{counts}"

    def make_request(request_id: int) -> tuple:
        typed_at = START_TIME + timedelta(minutes=30 * rng.randrange(100))
        chosen = rng.choice(
            [make_text(1, 0.1)] * 8 + [None, "", f" {make_text(1)}", make_text(2)]
        )
        return (
            request_id,
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice([typed_at] * 9 + [None]),
            typed_at + timedelta(hours=rng.choice([0, 0, 0, 70])),
            rng.choice(
                [
                    make_text(2),
                    make_text(3, 0.1),
                    f"{make_text(2)}\n",
                    "qqqq ab",
                    make_text(1),
                    "",
                    " ",
                    None,
                ]
            ),
            rng.choice(
                [
                    "",
                    "",
                    None,
                    " ",
                    "zz",
                    "z" * 200,
                    *((chosen or "")[:n] for n in (1, 2)),
                ]
            ),
            chosen,
        )

    corpus = [
        make_corpus_line([1, 1, 1, 2, 3, 7, 0, -1]) for _ in range(500)
    ] + EDGE_CASE_CORPUS_LINES * 2
    added_lines = [
        make_corpus_line([1, 2, 9, -2, -20]) for _ in range(80)
    ] + EDGE_CASE_CORPUS_LINES
    additions = [
        (
            i,
            1 + i % 4,
            START_TIME + timedelta(hours=rng.randrange(99)),
            pick_collection(),
            line,
        )
        for i, line in enumerate(added_lines)
    ]
    bodies = [make_text(rng.randrange(3, 40), 0.1) for _ in range(25)]
    bodies += [bodies[0], None, "", " \n", "ac", "a cut"]
    bodies += ["a\nb\tc\r\nab", "\x01ctl a b", "qqqq " * 4]
    requests = [make_request(request_id) for request_id in range(400)]
    model_lines = [
        f"{make_text(3)}\t{rng.choice([0.5, 0.25, 1e-7])}" for _ in range(150)
    ]
    languages = ["en", "EN", "he", "", None, "x/y"]
    return {
        "corpus_lines": [(i, pick_collection(), line) for i, line in enumerate(corpus)],
        "corpus_additions": additions + additions[::7],
        "stop_words": [(word,) for word in STOP_WORDS],
        "stage_lines": [
            *(make_stage_line() for _ in range(150)),
            *(("target", line) for line in EDGE_CASE_STAGE_LINES),
        ],
        "model_lines": [(line,) for line in model_lines + EDGE_CASE_MODEL_LINES * 2],
        "passages": [
            (
                i,
                rng.choice([1, 2, None]),
                rng.choice([1990, 2001, 987, None]),
                pick_collection(),
                body,
            )
            for i, body in enumerate(bodies)
        ],
        "typing_log": requests + requests[::9],
        "documents": [
            (i, body, rng.choice(languages)) for i, body in enumerate(bodies)
        ],
    }
