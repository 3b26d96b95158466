"""A small synthetic corpus of texts and embeddings that covers edge-case rows."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": ["ka", "lo", "mi", "tu", "ren", "sa", "vo", "ni"],
    "zü": ["zü", "bré", "gh", "þo", "wex", "jy", "qa", "öd"],
}

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

# Added to every table: names that collide with output or internal columns, or need escaping.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "Kept",
    "n_words",
    "size",
    "key",
    "found",
    "input",
    "row",
    "rest",
    "a.b`c",
]


def prose(seed: int, words: int, lang: str = "ka") -> str:
    """Generate random text in a synthetic language. The same seed yields the same prefix."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"kalo{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def junk(seed: int, words: int) -> str:
    """Generate low-quality text: uppercase words with trailing symbols."""
    return " ".join(f"{word.upper()}###" for word in prose(seed, words).split())


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(pa.table({"doc_id": range(len(texts)), "text": texts}))


def write_corpus(output_dir: Path, empty: bool = False) -> str:
    """Write the four corpus tables as Parquet files, with no rows if `empty` is set."""
    documents, labels = _make_documents_and_labels()
    tables = {
        "documents": documents,
        "labels": labels,
        "embeddings": _make_embedding_rows(),
    }
    for name, rows in {**tables, "benchmark": _make_benchmark_rows()}.items():
        fields = {
            **SCHEMAS[name],
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string()),
        }
        records = [
            dict(zip(fields, [*row, *CONFLICTING_COLUMN_NAMES], strict=True))
            for row in rows
        ]
        table = pa.Table.from_pylist([] if empty else records, pa.schema(fields))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_benchmark_rows() -> list[tuple]:
    items = [
        (1, prose(9001, 30)),
        (2, prose(9002, 8)),
        (3, "ka"),
        (None, prose(9003, 14)),
    ]
    return [*items, items[0], (7, items[0][1]), (4, None), (5, "")]


def _make_documents_and_labels() -> tuple[list[tuple], list[tuple]]:
    rows, labels = [], [
        (None, 1, 0),
        (1, None, None),
        (2, 1, 0),
        (2, 0, 0),
        (9999, 1, 0),
    ]
    for doc_id in range(120):
        lang, is_high_quality = "zü" if doc_id % 3 == 0 else "ka", doc_id % 6 != 1
        lines = [prose(10 * doc_id + i, 25, lang) for i in range(1 + doc_id % 4)]
        text = "\n".join(
            lines if is_high_quality else [*lines, *lines, junk(doc_id, 20)]
        )
        rows.append((doc_id, text, lang, ["hot", "hot", "b", "Z", "é"][doc_id % 5]))
        labels.append((doc_id, int(is_high_quality), 0))

    base = prose(5000, 200)
    passage = prose(5001, 35)
    line = prose(5002, 9)
    edge_case_texts = [
        None,
        None,
        "",
        " \t\r\n\v\f ",
        "12 + 34 = 46 €",
        "ka",
        "KA",
        "日本語 😀 a\0b\xa0c",
        prose(5003, 30_000) + " " + passage,
        "ka" * 100_000,
        "lo " * 500,
        base,
        base,
        base.upper(),
        "  " + base.replace(" ", "\t ") + "\r\n",
        replace_words(base, 50),
        replace_words(base, 50, 90, 130),
        *(
            f"{prose(5010 + shift, shift)} {passage} {prose(5040 + shift, 9)}"
            for shift in (1, 8)
        ),
        " ".join(passage.split()[1:]),
        f"{line}\r\n\r\n{line}\nlo\nlo\nmi\n\n{prose(5004, 12)}\n",
        f"x{line}y\n{line[:9]}{line[11:]}\nxyz{line}\n{prose(5005, 12)}",
        f"{prose(5006, 20)} {prose(9001, 30).upper().replace(' ', ', ')} {prose(5007, 5)}",
        replace_words(prose(9001, 30), 4, 11, 18, 25),
        replace_words(prose(9001, 30), *range(0, 30, 4)),
        f"{prose(5008, 6)} {replace_words(prose(9002, 8), 3)}",
        prose(9003, 14),
        f"MIT License. {prose(5009, 60)} (CC-BY-SA) cc by GNU General\nPublic license; apache",
        "license. All rights reserved",
    ]
    rows += [(200 + i, text, None, "odd") for i, text in enumerate(edge_case_texts)]
    rows += [(None, prose(5100, 40), "ka", None), (None, base, "ka", None), (None,) * 4]
    rows += [
        rows[4],
        rows[4],
        (5, prose(5101, 50), "ka", "b"),
        (-7, prose(5102, 3), "ka", "tiny"),
    ]
    rows += [
        (300, prose(5103, 150), "ka", "b"),
        (300, replace_words(prose(5103, 150), 9), "ka", "b"),
    ]
    rows += [(301, "", "ka", "wordless")]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows], labels


def _make_embedding_rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    chain = [rng.normal(size=64)]
    for cosine in (0.9801, 0.985, 0.9799, 0.999):
        chain.append(make_vector_at_cosine(chain[-1], cosine, rng))
    first = chain[0].tolist()
    invalid = [None, [], [0.0] * 64]
    invalid += [[value, *first[1:]] for value in (None, np.nan, np.inf, -np.inf)]
    valid = [
        *chain,
        chain[0],
        chain[0] * 1e30,
        chain[0] * 1e-30,
        -chain[0],
        chain[0][:63],
    ]
    valid += [
        *rng.normal(size=(40, 64)),
        np.array([2.0]),
        np.array([3.0]),
        np.array([-1.0]),
    ]
    vectors = [vector.tolist() for vector in valid] + invalid * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(vectors)]
    rows += [
        (1, first, 2),
        (2, first, None),
        (3, first, None),
        (None, first, 1),
        (None, first, 3),
    ]
    return [*rows, rows[20], (rows[21][0], rows[22][1], 1), (None, None, None)]
