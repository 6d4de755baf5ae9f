"""Edge-case rows for every table. All texts, including the malformed ones, are synthetic test data."""

from datetime import datetime, timedelta
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq

from gistmill.sources.corpus import SCHEMAS

OIL = "Oil prices fell. Oil supply rose. It is what it is. Prices fell as supply rose. Cats sleep. Oil, oil demand."

TEXTS = [
    OIL,
    OIL,
    None,
    "",
    " \t\r\n ",
    "Oil fell.",
    "Oil fell. It is.",
    "It is. So be it! ... --",
    "Oil fell. Cats sleep.",
    "Oil fell. " * 4,
    "no punctuation at all just water and more water",
    '"Quoted start." OIL ROSE!\tWater fell?\r\nHarvest came.\rMarket price 3.5 rose.Then it fell.\xa0Dr. Abo left.',
    "Größe zählt für die Stadt. Die Größe der Stadt wächst. Über die Stadt fliegt ein Zeppelin.",
    "Нефть упала. Нефть выросла. Кошки спят. 油价下跌。 Oil 🙂 fell. Oil rose.",
    "  Padded oil.   \n\n\t Padded water.  \n under_score 007 x. don't stop oil. ",
    'Mr. Abo met Prof. Ilo at 9 a.m. (They left.) “Oil fell.”Water rose.") Ado.Dr. Who? E.g. oil. No. 5 won.',
    "Oil " + "x" * 3000 + " fell. " + "water " * 3000 + "oil. Water rose.",
    " ".join(f"Item {i % 90} costs {i % 7} in market {i % 13}." for i in range(300)),
    " ".join(
        f"Oil price n{i}. U{i} v{i}. Oil w{i} w{i}. Water x{i % 2}." for i in range(6)
    ),
    *[OIL] * 5,
    *[f"{OIL} Serial{i} here." for i in range(6)],
]
HEADLINES = [
    "Oil prices fell.",
    '"Oil prices"',
    None,
    "",
    "!!",
    "Oil fell, oil!",
    "Line\r\nbreak\n\noil\r",
    "Water",
]
OUTLETS = ["daily", "Daily", None, ""]
LANGUAGES = ["en", None, "de", "ru", "EN"]

FIRST_ID = 9_000_000_000_000
NOON = datetime(2024, 3, 9, 12)
ONE_MICROSECOND = timedelta(microseconds=1)

CSV_FILES = [
    "",
    "\ufeff",
    "\n\r\n",
    "headline,title,text",
    f'\ufeffTEXT,Headline,title\r\n"{OIL}",Oil fell,\r\n\r\n"{OIL}",Oil fell,""\n',
    '\nlead,name,body\none\n \n""\n1,2\n,,\n,,\n1,2,3,4\n,,,\n#a\\, b ,"say ""hi"",\r\n\r\nOil fell. Oil rose\\"',
    'headline,title\n"Oil","x","Oil fell. Oil rose. And cut off ""here\n',
    '"title","text","headline"\nnull,NA,\\N\n"""",""""""," "\nx,y,"',
    "text,text,title\na,b,Oil fell. Cats sleep.\r\n",
    "text,headline,title,more\na,b,c",
    "headline,,text\n" + "," * 30_000 + '\n\uffff,"\0",c',
]


def articles():
    timestamps = [
        NOON,
        None,
        NOON,
        datetime(2023, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2, 30),
    ]
    field_values = zip(
        TEXTS,
        cycle(HEADLINES),
        cycle(["Cats demand", None, "", "the"]),
        cycle(LANGUAGES),
        cycle(OUTLETS),
    )
    rows = [
        (
            FIRST_ID + i,
            headline,
            title,
            text,
            lang,
            outlet,
            [FIRST_ID + i // 4, None][i % 7 == 6],
            timestamps[i % 5],
        )
        for i, (text, headline, title, lang, outlet) in enumerate(field_values)
    ]
    return rows + [
        (doc_id, "Oil", None, OIL, "en", "daily", -1, NOON)
        for doc_id in (-(2**63), 2**63 - 1)
    ]


def article_changes():
    day = timedelta(days=1)
    changes = [
        (0, "delete", None, NOON, NOON),
        (1, "upsert", "Cats sleep. Cats purr.", NOON + day, NOON + day),
        (1, "upsert", OIL, NOON, NOON + 60 * day),
        (8, "upsert", "One sentence only.", NOON, NOON + day),
        (9, "upsert", OIL, NOON, NOON + day + ONE_MICROSECOND),
        (9, "delete", OIL, NOON, NOON - 60 * day),
        (11, "delete", None, NOON, NOON),
        (11, "DELETE", OIL, NOON + ONE_MICROSECOND, NOON),
        (12, "upsert", None, NOON, NOON),
        (500, "delete", None, NOON, NOON),
        (501, "insert", OIL, NOON, NOON),
    ]
    rows = [
        (
            FIRST_ID + i,
            FIRST_ID + doc_offset,
            operation,
            OUTLETS[i % 4],
            HEADLINES[i % 8],
            None,
            text,
            changed_at,
            received_at,
        )
        for i, (doc_offset, operation, text, changed_at, received_at) in enumerate(
            changes
        )
    ]
    return rows + rows[1:3]


def summary_pairs():
    texts = [
        "oil prices fell",
        "Oil prices rose. Cats sleep. It is.",
        None,
        "",
        "it is",
        "OIL " * 500,
        OIL,
    ]
    delays = [
        timedelta(0),
        timedelta(hours=72),
        timedelta(hours=72) + ONE_MICROSECOND,
        -ONE_MICROSECOND,
        timedelta(hours=12),
    ]
    doc_ids = [
        FIRST_ID,
        FIRST_ID,
        FIRST_ID + 1,
        FIRST_ID + 2,
        None,
        FIRST_ID + 777,
        FIRST_ID + 9,
        FIRST_ID + 17,
    ]
    text_pairs = [(predicted, reference) for predicted in texts for reference in texts]
    rows = [
        (
            FIRST_ID + i,
            doc_ids[i % 8],
            ["birch", "Birch", None][i % 3],
            predicted,
            reference,
            NOON + delays[i % 5],
            NOON,
        )
        for i, (predicted, reference) in enumerate(text_pairs)
    ]
    rows += [
        (-1 - i, FIRST_ID, "steady", "oil", "oil rose", NOON, NOON) for i in range(120)
    ]
    rows += [
        (-500, FIRST_ID, "twin", "oil", "oil rose", NOON, NOON),
        (-501, FIRST_ID, "mute", None, OIL, NOON, NOON),
    ]
    return rows + rows[:3]


def summary_ratings():
    pair_ids = [*(FIRST_ID + i % 52 for i in range(130)), -1, -2, -500, -501]
    return [
        (FIRST_ID + i, pair_id, "r1", [1, 5, 3, None, 0, 6, 4][i % 7])
        for i, pair_id in enumerate(pair_ids)
    ]


def live_sentences():
    half_hour = timedelta(minutes=30)
    sentences = [
        "Oil fell. It rose.",
        " Oil FELL ",
        "",
        None,
        "it is",
        "Cats sleep",
        "Oil fell. It rose.",
        "oil\ncats",
    ]
    rows = [
        (str(10**7 - 4 + i), FIRST_ID, i // 3, sentences[i], NOON + i * half_hour, NOON)
        for i in range(8)
    ]
    # The middle sentence arrives last and merges two sessions; the final one falls just outside the session gap.
    time_offsets = [
        (0 * half_hour, -60),
        (2 * half_hour, -60),
        (half_hour, 60),
        (3 * half_hour + ONE_MICROSECOND, 0),
    ]
    sent_ids = ["007", " 7,", 'a"b\nc', ""]
    rows += [
        (
            sent_ids[i],
            FIRST_ID + 1,
            -i,
            f"Water rose {i}",
            NOON + posted_offset,
            NOON + timedelta(days=arrival_days),
        )
        for i, (posted_offset, arrival_days) in enumerate(time_offsets)
    ]
    rows += [
        ("only", FIRST_ID + 2, 0, "Oil", NOON, NOON),
        ("null", FIRST_ID + 3, 0, None, NOON, NOON),
    ]
    rows += [(f"blank{i}", FIRST_ID + 4, i, "it is", NOON, NOON) for i in range(110)]
    long_report = [
        f"Oil {i % 9} w{i % 31}" if i % 50 else f"lone{i}" for i in range(270)
    ]
    rows += [
        (f"s{i}", FIRST_ID + 5, i, text, NOON, NOON)
        for i, text in enumerate(long_report)
    ]
    return rows + rows[:2]


def sentence_picks():
    sent_ids = [row[0] for row in live_sentences()[:40]] + ["unknown"]
    return [
        (sent_id, "e1", [True, False, None, False][i % 4])
        for i, sent_id in enumerate(sent_ids + sent_ids[:10])
    ]


def sentence_edges():
    weights = [
        0.5,
        0.0,
        None,
        float("nan"),
        -1.0,
        float("inf"),
        1.0000000000000002,
        0.3,
        0.2,
        -float("inf"),
        0.2,
    ]
    sent_ids = ["9", "10", "09", "", "é", "～", "🙂"]
    pairs = [(src, dst) for src in sent_ids[:5] for dst in sent_ids]
    rows = [
        (FIRST_ID, src, dst, weight)
        for (src, dst), weight in zip(pairs + pairs[:9], cycle(weights))
    ]
    rows += [
        (FIRST_ID, None, "x", 0.9),
        (FIRST_ID + 1, "1", None, 0.9),
        (FIRST_ID + 1, None, None, None),
    ]
    rows += [
        (FIRST_ID + 2, "1", "1", 1.0),
        (FIRST_ID + 3, "1", "2", 0.0),
        (FIRST_ID + 3, "2", "1", 0.0),
    ]
    rows += [
        (FIRST_ID + 4, str(i), str(i + 1), 0.1 if i == 200 else 0.4) for i in range(260)
    ]
    rows += [
        (FIRST_ID + 5, *edge, 0.25 + i % 2)
        for i in range(130)
        for edge in (("hub", str(i)), (str(i), "hub"))
    ]
    return rows


def build_edge_case_rows():
    return {
        "articles": articles(),
        "article_files": [
            (-1 - i, content, NOON)
            for i, content in enumerate(CSV_FILES + CSV_FILES[4:5])
        ],
        "article_changes": article_changes(),
        "documents": [
            (FIRST_ID + i, text, LANGUAGES[i % 5], OUTLETS[i % 4], 0)
            for i, text in enumerate(TEXTS)
        ],
        "live_sentences": live_sentences(),
        "sentence_picks": sentence_picks(),
        "sentence_edges": sentence_edges(),
        "summary_pairs": summary_pairs(),
        "summary_ratings": summary_ratings(),
        "feature_articles": [
            (FIRST_ID, None, None, "Loses. To. The archive."),
            (FIRST_ID - 1, None, None, "İ 😀. B?! (c.) d"),
        ],
        "boundary_marks": [
            (
                -1 - 2 * position - doc_offset,
                FIRST_ID - doc_offset,
                position - 1,
                "odd",
                (True, False, None)[position % 3],
            )
            for position in range(40)
            for doc_offset in (0, 1)
        ],
        "stop_words": [("the", "en")],
        "abbreviations": [],
    }


def write(output_dir, sample_dir):
    """Write each sample table with its edge-case rows appended, and return the output directory."""
    for table_name, rows in build_edge_case_rows().items():
        sample = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row, strict=True)) for row in rows],
            sample.schema,
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def write_empty_corpus(output_dir, sample_dir):
    """Write every table with its schema but no rows, and return the output directory."""
    for table_name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table_name}.parquet").empty_table(),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
