"""A small synthetic test dataset covering edge cases."""

import math
import random
import warnings
import zipfile
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallywell.schema import QUESTIONS
from tallywell.sources.dataset import table_path
from tests.support import (
    HEADER,
    TIMESTAMP_TYPE,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    at,
    line,
    make_message,
    response,
    make_zip,
)

STANDARD_ANSWERS = dict.fromkeys(QUESTIONS, ("Yes", "No", "Maybe")) | {
    "gender": ("Female", "Male"),
    "country": ("Aland", "Côte, Basse", "Dorne", "Unlisted"),
    "occupation": ("Office", "Arts, media", "Trades"),
    "self_employed": ("Yes", "No"),
    "family_history": ("Yes", "No"),
    "treatment": ("Yes", "No"),
    "days_indoors": ("61+ days", "None, goes out daily", "1-14 days"),
    "mood_swings": ("High", "Low", "Medium"),
    "care_options": ("Yes", "No", "Not sure"),
}
NONSTANDARD_ANSWERS = (None, None, "", " ", "NA", "n/a", "yes", " Yes\u00a0", "Y")
NONSTANDARD_ANSWERS += ("\U0001f642", "\uff5e", "a;b=c")
RANGES = (
    " 15-30 DAYS ",
    "30-15 days",
    "7-7 days",
    "1000+ days",
    "1\u201314 days",
    "1-14 days\n",
)
TIMES = (
    "2025-03-07 09:05:00",
    "2025-03-07T09:05",
    "2025-03-07 09:05Z",
    "2025-03-07T00:05+05:30",
    "2025-03-07T23:59:59.5-0800",
    "2025-03-07 09:05:00.123456+02",
    "2025-03-09 02:30:00",
    "1969-12-31 23:59:59",
    "2024-02-29",
    '"2025-03-07 09:05:00"',
    "3/7/2025 9:05",
    "12/31/2024 23:59",
    "07.03.2025 09:05:00",
    "",
    '""',
    " ",
    "2025",
    "2025-3-7",
    " 2025-03-07",
    "2025-03-07 ",
    "2025-02-29 10:00:00",
    "2025-03-07 24:00:00",
    "2025-03-07 09:60",
    "0000-00-00 00:00:00",
    "2/30/2025 9:05",
    "3/7/25 9:05",
    "31.04.2025 09:05:00",
    '"2025-03-07, morning"',
    "NA",
)


def write_odd_dataset(output_dir: Path, empty: bool = False) -> str:
    """Write all tables (schemas only if `empty` is set) and return the dataset directory."""
    current_rows = _generate_responses(random.Random(1), 1200)
    tables = {
        "survey_responses": pa.Table.from_pylist(current_rows, RESPONSE_SCHEMA),
        "previous_responses": pa.Table.from_pylist(
            _make_previous_snapshot(current_rows), RESPONSE_SCHEMA
        ),
        "response_feed": pa.Table.from_pylist(
            _generate_feed(random.Random(2)), MESSAGE_SCHEMA
        ),
        "survey_csv_lines": _make_table(
            _make_export_lines(), "export_id", "line_no", "line_text"
        ),
        "landing_files": _make_file_table(
            LANDING_FILES, "file_id", "file_path", "landed_at", "file_text"
        ),
        "landing_archives": _make_file_table(
            _make_archives(), "archive_id", "archive_name", "downloaded_at", "zip_bytes"
        ),
        "countries": _make_table(
            _COUNTRIES, "country", "world_region", "adult_population"
        ),
        "answer_codebook": _make_table(
            _make_codebook(), "question", "spelling", "answer"
        ),
        "population_targets": _make_table(
            _make_targets(), "country", "question", "answer", "target_share"
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, table_path(str(output_dir), name)
        )
    return str(output_dir)


def _make_table(rows, *columns: str) -> pa.Table:
    return pa.table(list(zip(*rows)), columns)


def _make_file_table(contents: dict, *columns: str) -> pa.Table:
    timestamps = pa.array([at("2025-03-07")] * len(contents), TIMESTAMP_TYPE)
    ids = range(1, len(contents) + 1)
    return pa.table([ids, list(contents), timestamps, list(contents.values())], columns)


def _generate_answers(rng: random.Random) -> dict:
    """Generate correlated answers: higher latent stress favours each question's first option."""
    latent_stress = rng.random()
    answers = {
        question: (
            options[0] if rng.random() < latent_stress * 0.6 else rng.choice(options)
        )
        for question, options in STANDARD_ANSWERS.items()
    }
    predictors = (
        "family_history",
        "care_options",
        "mental_health_history",
        "growing_stress",
    )
    log_odds = 1.5 * sum(answers[question] == "Yes" for question in predictors) - 3.4
    answers["treatment"] = (
        "Yes" if rng.random() < 1 / (1 + math.exp(-log_odds)) else "No"
    )
    return {
        q: rng.choice(NONSTANDARD_ANSWERS) if rng.random() < 0.06 else a
        for q, a in answers.items()
    }


def _generate_responses(rng: random.Random, count: int) -> list[dict]:
    start = at("2025-01-01")
    days = [day for day in range(170) if not 31 <= day < 70]
    rows = [
        {
            "submitted_at": start + timedelta(rng.choice(days), rng.randrange(86400)),
            **_generate_answers(rng),
        }
        for _ in range(count)
    ]
    rows += [{**row, "submitted_at": None} for row in rows[:25]]
    rows += [rows[30]] * 40 + rows[40:50] + [response()] * 3
    rows += [
        response("2025-04-02", days_indoors=label, growing_stress="Yes")
        for label in RANGES
    ]
    boundary_times = (
        "2025-02-28 18:30",
        "2025-03-31 18:29:59.999999",
        "2025-03-31 18:30",
        "2025-05-01",
    )
    rows += [
        response(time, treatment="Yes", country="Co\u0302te, Basse")
        for time in boundary_times
    ]
    free_text = "Other: cafe\u0301 " + "x" * 6000
    rows.append(response("2024-10-31 23:59:59.999999", occupation=free_text))
    return rows


def _make_previous_snapshot(current_rows: list[dict]) -> list[dict]:
    rows = [
        row
        for row in current_rows
        if (row["submitted_at"] or at("2025-01-01")) < at("2025-06-05")
    ]
    rows[3] = {**rows[3], "gender": "changed"}
    rows[5] = {
        **rows[5],
        "treatment": rows[5]["country"],
        "country": rows[5]["treatment"],
    }
    return rows[1:] + [rows[9], response("2024-09-15", country="Pilot"), response()]


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = []
    for message_id in rng.sample(range(100, 900), 500):
        received_at = at("2025-03-01") + timedelta(hours=rng.randrange(0, 700, 7))
        rows.append(
            {
                "message_id": message_id,
                "response_id": rng.choice(
                    [None, 7, 7, *[rng.randrange(-3, 90) << 16] * 9]
                ),
                "received_at": received_at,
                "withdrawn": rng.choice([None, False, False, False, True]),
                "submitted_at": received_at
                - timedelta(seconds=rng.uniform(-9000, 200_000)),
                **_generate_answers(rng),
            }
        )
    rows += [
        make_message(1, 1, "2025-03-02", time="2025-03-01", country="Aland"),
        make_message(2, 2, "2025-03-02 00:00:00.000001", time="2025-03-01"),
        make_message(3, 3, "2025-03-02", time="2025-03-02", country="Withdrawn later"),
        make_message(4, 3, "2025-03-30", withdrawn=True),
        make_message(6, 5, "2025-03-02", country="Wins the tie"),
        make_message(5, 5, "2025-03-02", time="2025-03-01", country="Loses the tie"),
    ]
    return rows + rows[:40] + [rows[0]] * 5


EDGE_CASE_LINES = [
    *(line(time) for time in TIMES),
    line(),
    line(),
    "",
    "   ",
    "\t",
    "\x01",
    line(country="lone\rreturn", occupation='"quoted\rreturn"'),
    HEADER,
    ",",
    "#no comment",
    line(width=1),
    line(width=16),
    line(width=18),
    line() + ",",
    line(country='"Côte, Basse"', occupation='"says ""hi"", twice"', gender='""'),
    line(country=" padded ", occupation="back\\slash\\", gender="NA", care_options=" "),
    line(
        occupation='"ends in a backslash\\"', treatment="\U0001f642", self_employed=""
    ),
    line(occupation='"' + "long, " * 4000 + '"'),
    ",".join(f'"{field}"' for field in line().split(",")),
]


def _make_export_lines() -> list[tuple]:
    exports = {
        1: [HEADER, *EDGE_CASE_LINES],
        2: [HEADER],
        3: ["a,b", "a,b", HEADER, line()],
        4: [""],
    }
    return [
        (export_id, line_no, text)
        for export_id, lines in exports.items()
        for line_no, text in enumerate(lines, 1)
    ][::-1]


_VALID_CSV = f"{HEADER}\n{line()}\n{line('2025-03-08', gender='Female')}\n"
LANDING_FILES = {
    "survey good.csv": _VALID_CSV,
    "survey good (copy).csv": _VALID_CSV,
    "survey odd lines.csv": "\n".join([HEADER, *EDGE_CASE_LINES]),
    "survey windows.csv": f"\ufeff{HEADER}\r\n{line()}\r\n  \r\n\r\n{line(care_options='')}\r\n",
    "survey recased.csv": f"{HEADER.upper().replace(',', ' , ')}\n{line()}",
    "survey swapped.csv": _VALID_CSV.replace("Gender,Country", "Country,Gender"),
    "survey doubled.csv": 'Gender,Age,"gender",Age,Timestamp\nFemale,40,Male,41,2025-03-07\nonly\n',
    "survey one in twenty.csv": "\n".join([HEADER, *[line()] * 19, line(width=3)]),
    "survey one in nineteen.csv": "\n".join([HEADER, *[line()] * 18, line(width=3)]),
    "survey header only.csv": HEADER + "\n",
    "survey late header.csv": f"\n  \n{_VALID_CSV}",
    "survey empty.csv": "",
    "survey empty too.csv": "",
    "mark inside.csv": "a,b\n\ufeff1,2\n3,4",
    "survey mark only.csv": "\ufeff",
    "survey blank.csv": " \n\r\n",
    "survey upper.CSV": _VALID_CSV,
    "old/survey nested.csv": _VALID_CSV,
    "readme.txt": "no table",
    "notes 100%+.csv": 'no,note\r\n1,"two\r\n\r\nlines, ""quoted"""\n2,"\n"\n""\n3,,,\n4\n5,x\n6,y',
    "numbers.csv": (
        "int,huge,real,flag,gaps,padded,day,mixed,word,\n"
        "-9223372036854775808,9223372036854775808,1e3,TRUE,NA, 1,2025-03-07,1,NaN\n"
        "+007,1,-.5,false,N/A,2,2025-03-08,true,1d,,ignored\n"
        "NA,,5.\n"
    ),
}


def _make_archives() -> dict[str, bytes]:
    uncompressed_zip = make_zip(
        [("a.csv", _VALID_CSV), ("about.txt", "checksummed text")], zipfile.ZIP_STORED
    )
    with warnings.catch_warnings(action="ignore"):
        duplicate_name_zip = make_zip(
            [("a.csv", "replaced text"), ("a.csv", _VALID_CSV)], zipfile.ZIP_STORED
        )
    contents = [
        make_zip(
            [
                ("Survey Export.csv", LANDING_FILES["survey odd lines.csv"]),
                ("b.csv", _VALID_CSV),
            ]
        ),
        make_zip([("Survey Export.csv", LANDING_FILES["survey windows.csv"])]),
        make_zip(
            [
                (
                    "many.csv",
                    "\r\n".join([HEADER, *(line(country=str(n)) for n in range(900))]),
                )
            ]
        ),
        make_zip(
            [
                ("header.csv", HEADER),
                ("empty.csv", ""),
                ("_a: 100% café+.csv", _VALID_CSV),
            ]
        ),
        make_zip([("n" * 300 + ".csv", _VALID_CSV), ("..\\up.csv", _VALID_CSV)]),
        make_zip(
            [
                (name, _VALID_CSV)
                for name in ("about.txt", "old/a.csv", "../a.csv", "A.CSV")
            ]
        ),
        make_zip([]),
        uncompressed_zip,
        uncompressed_zip,
        duplicate_name_zip,
        # The remaining archives are intentionally corrupt.
        uncompressed_zip.replace(b"checksummed", b"checksumMed"),
        duplicate_name_zip.replace(b"replaced", b"replaCed"),
        uncompressed_zip[:-30],
        b"<html>no archive</html>",
        b"",
    ]
    return {f"download {index}.zip": content for index, content in enumerate(contents)}


_COUNTRIES = [
    ("Aland", "North", 1_000_000),
    ("Côte, Basse", "South", 0),
    ("Dorne", None, 500_000),
    ("Nobody", "North", 250_000),
    ("Uncounted", "East", None),
]


def _make_codebook() -> list[tuple]:
    standard_entries = [
        (question, answer.lower(), answer)
        for question, answers in STANDARD_ANSWERS.items()
        for answer in answers
        if question != "social_weakness" and answer != "Unlisted"
    ]
    return [
        *standard_entries,
        ("treatment", "y", "Yes"),
        ("care_options", "n/a", "Not sure"),
        ("gender", "x", "Y"),
        ("gender", "y", "Male"),
    ]


def _make_targets() -> list[tuple]:
    shares = {
        "Female": 0.5,
        "Male": 0.52,
        "Office": 0.5,
        "Arts, media": 0.1,
        "Yes": 0.2,
        "No": 0.8,
    }
    return [
        (country, question, answer, shares.get(answer, trades_share))
        for country, trades_share in (
            ("Aland", 0.4),
            ("Dorne", 0.0),
            ("Côte, Basse", None),
        )
        for question in ("gender", "occupation", "self_employed")
        for answer in STANDARD_ANSWERS[question]
    ] + [("Unlisted", "gender", "Female", 1.0), ("Aland", "gender", "Not given", 0.3)]
