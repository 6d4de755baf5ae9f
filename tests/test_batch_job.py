"""Tests for the CSV batch job, its CLI, and its input and output formats."""

import csv
import io
import random

import pytest

from gistmill.jobs.csv_folder import main, with_record_ids
from gistmill.operators import documents
from gistmill.operators.documents import with_doc_ids
from gistmill.plans import files
from gistmill.sources import article_csv, edge_csv, text_records
from gistmill.sources.corpus import SCHEMAS
from tests.brute_force import Document, parse_csv, recall, split_news
from tests.odd_corpus import OIL
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    (folder / "a.csv").write_text(
        f'headline,title,text\nOil fell,,"{OIL}"\nbroken\nShort,,Oil.\n'
    )
    (folder / "b.csv").write_text(
        "text,title,headline\nCats sleep. Dogs bark.,,Cats purr"
    )
    return str(folder)


def test_folder_job_writes_every_summary_with_its_score(spark, model, tmp_path):
    result = files.summarize_csv_folder(spark, model.folder, str(tmp_path))
    assert_same_rows(result.drop("doc_id"), model.csv_summaries())
    assert (
        result.select("doc_id").distinct().count()
        == spark.read.parquet(f"{tmp_path}/scores").count()
    )
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == sum(
        row[3] for row in model.audit_article_csv()
    )


def test_doc_ids_are_unique_and_deterministic(spark, model, configure):
    baseline = collect_rows(files.assign_doc_ids(spark, model.folder))
    assert_same_rows(
        [(*row[:2], row[3]) for row in baseline],
        [row[:3] for row in model.read_article_csv()],
    )
    assert len({row[2] for row in baseline}) == len(baseline)
    configure(
        {"spark.sql.shuffle.partitions": 7, "spark.sql.files.maxPartitionBytes": 1000}
    )
    assert_same_rows(files.assign_doc_ids(spark, model.folder), baseline)


def test_doc_ids_are_unique_despite_hash_collisions(spark):
    records = spark.range(50).selectExpr("id", "'same' as fingerprint")
    assert (
        with_doc_ids(records, ["fingerprint"], ["id"])
        .select("doc_id")
        .distinct()
        .count()
        == 50
    )


def test_too_many_hash_collisions_raise_an_error(spark, monkeypatch):
    monkeypatch.setattr(documents, "_TIE_BITS", 3)
    with pytest.raises(Exception, match="Too many records"):
        with_doc_ids(
            spark.range(9).selectExpr("id", "'same' as fingerprint"),
            ["fingerprint"],
            ["id"],
        )


def test_doc_ids_depend_on_path_relative_to_input_folder(spark, tmp_path):
    ids = []
    for root in (tmp_path / "here", tmp_path / "moved a" / "level"):
        for day in ("mon", "tue"):
            (root / day).mkdir(parents=True)
            (root / day / "articles.csv").write_text("a,b,c\n1,2,3")
        pattern = f"{root}/*/articles.csv"
        ids.append(
            {
                row.doc_id
                for row in with_record_ids(
                    article_csv.read_records(spark, pattern), pattern
                ).collect()
            }
        )
    assert ids[0] == ids[1]
    assert len({doc_id >> documents._TIE_BITS for doc_id in ids[0]}) == 4


def test_text_job_summarizes_sentences_split_by_grammar_rules(spark, sample):
    actual = {
        row[:2]: row
        for row in files.summarize_csv_to_text(spark, sample.folder).collect()
    }
    records = list(sample.read_article_csv())
    sentence_matches = []
    assert len({row.doc_id for row in actual.values()}) == len(records)
    for file_id, record_no, headline, _, text in records:
        row = actual[file_id, record_no]
        sentence_matches += [
            sentence in row.sentences
            for sentence in split_news((text or "").lower(), sample.abbreviations)
        ]
        document = Document(row.sentences, sample.stop_words)
        record = f"({row.doc_id},({document.summary()},{'null' if headline is None else headline}))"
        expected = record.replace("\r", "\n").partition("\n")[0], recall(
            document.summary(), headline
        )
        assert (row.summary_line, row.recall) == (
            expected if len(document.nodes) > 1 else (None, None)
        )
    assert sum(sentence_matches) >= 0.93 * len(sentence_matches)


def test_cli_options(spark, tmp_path):
    records = "Oil,,Dr. Abo saw oil. Oil fell.\n" + "Cats,,Cats nap. Dogs bark.\n" * 9
    (tmp_path / "in.csv").write_text(f"headline,title,text\n{records}")
    options = ["--grammar", "--text", "--single-file"]
    assert (
        main([*options, f"{tmp_path}/in.csv", f"{tmp_path}/text", "10", "0.15", "all"])
        == 0
    )
    (summaries_file,), (scores_file,) = (
        (tmp_path / "text" / name).glob("part-*") for name in ("summaries", "scores")
    )
    assert ",(dr. abo saw oil.. oil fell.,Oil))\n" in summaries_file.read_text()
    assert scores_file.read_text().count(",1.0)\n") == 10
    assert (
        main(
            [
                f"{tmp_path}/in.csv",
                f"{tmp_path}/table",
                "10",
                "0.15",
                "all",
                "--single-file",
            ]
        )
        == 0
    )
    assert len(list((tmp_path / "table").glob("s*/part-*.parquet"))) == 2


@pytest.mark.parametrize(
    ("limit", "recalls"), [("all", [1.0, 0.5]), ("2", [1.0]), ("0", [])]
)
def test_cli_runs_the_job(spark, inbox, tmp_path, limit, recalls):
    assert main([inbox, f"{tmp_path}/out", "10", "0.15", limit]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/scores").select("recall"), zip(recalls)
    )


@pytest.mark.parametrize(
    "rest", ["", "10 0.15", "10 0.15 5 more", "ten 0.15 5", "10 1.5 5", "10 0.15 -1"]
)
def test_cli_prints_usage_and_writes_nothing_on_invalid_args(
    inbox, tmp_path, capsys, rest
):
    assert main([inbox, f"{tmp_path}/out", *rest.split()]) == 2
    assert capsys.readouterr().err.startswith("usage:")
    assert not (tmp_path / "out").exists()


def test_cli_does_not_overwrite_existing_output(spark, inbox, tmp_path):
    (tmp_path / "out" / "scores").mkdir(parents=True)
    assert main([inbox, f"{tmp_path}/out", "10", "0.15", "all"]) == 1
    assert [path.name for path in (tmp_path / "out").rglob("*")] == ["scores"]


def generate_corrupt_files(n_files, n_records):
    """Return the contents of synthetic CSV files, deliberately truncated at random offsets."""
    rng, contents = random.Random(1), []
    for _ in range(n_files):
        buffer = io.StringIO()
        for _ in range(n_records):
            quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            line_ending = rng.choice(["\n", "\r\n", "\n\n"])
            fields = [
                "".join(rng.choices('a é\\#",\n', k=rng.randrange(4)))
                for _ in range(rng.randint(2, 4))
            ]
            csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(
                fields
            )
        header = rng.choice(["", "\ufeff", "\n"]) + "title,text,headline\n"
        contents.append(
            header + buffer.getvalue()[: rng.randrange(20 * n_records)].rstrip("\r")
        )
    return contents


def parse_expected_articles(contents):
    return [
        (file_id, record_no, *fields)
        for file_id, content in enumerate(contents)
        for record_no, fields in enumerate(parse_csv(content)[1], 1)
        if fields
    ]


def test_parses_randomly_truncated_csv_files(spark):
    contents = generate_corrupt_files(3000, 3)
    uploads = spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, content string"
    )
    assert_same_rows(
        article_csv.filter_accepted_records(article_csv.parse_files(uploads)),
        parse_expected_articles(contents),
    )


def test_reads_large_files_with_block_boundaries_inside_quoted_fields(
    spark, tmp_path, configure, monkeypatch
):
    embedded_csv = 'a,b,c\nH,T,"' + 'x,y,z\r\n\n""q"",r,s\n' * 30
    contents = [
        *generate_corrupt_files(80, 12),
        embedded_csv + '"\nlast,one,here',
        embedded_csv,
        "\ufeff" + embedded_csv,
        "a,b,c\n1,2,3",
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    monkeypatch.setattr(article_csv, "WHOLE_FILE_BYTES", 15)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 37,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
    configure({"spark.sql.files.maxPartitionNum": 8})
    records = article_csv.read_records(spark, str(tmp_path))
    assert_same_rows(
        article_csv.with_file_ids(article_csv.filter_accepted_records(records)),
        parse_expected_articles(contents),
    )


def test_rejected_records_are_quarantined_with_record_numbers(spark, model, tmp_path):
    files.read_article_csv(spark, model.folder, f"{tmp_path}/rejected")
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert_same_rows(rejected.select("file_id", "record_no"), model.rejected_records())


def test_folder_names_may_contain_special_characters(spark, model, tmp_path):
    folder = f"file:{tmp_path}/up loads 100%"
    article_csv.write_uploads(
        spark.createDataFrame([(1, "a,b")], "file_id bigint, content string"), folder
    )
    assert (tmp_path / "up loads 100%" / "1.csv").read_text() == "a,b"
    assert files.write_score_lines(
        spark, model.folder, f"{tmp_path}/out[1]"
    ).count() == len(model.summarized)


def test_writes_summary_records_to_a_single_file(spark, tmp_path):
    rows = [(7, "oil fell.. cats sleep.", "Öl down"), (-8, "100%s", None)]
    summaries = spark.createDataFrame(
        rows, "doc_id bigint, summary string, headline string"
    )
    text_records.write_summary_records(summaries, f"{tmp_path}/out", single_file=True)
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert sorted(part_file.read_text("utf-8").splitlines()) == [
        "(-8,(100%s,null))",
        "(7,(oil fell.. cats sleep.,Öl down))",
    ]


def test_score_records_round_trip(spark, tmp_path):
    rows = [(7, 0.5), (8, 1.0), (2**63 - 1, 1 / 3), (-1, 1e-7 / 7), (0, None)]
    text_records.write_score_records(
        spark.createDataFrame(rows, "doc_id bigint, recall double"), f"{tmp_path}/out"
    )
    assert {("(7,0.5)",), ("(8,1.0)",), ("(0,NaN)",)} < set(
        collect_rows(text_records.read_lines(spark, f"{tmp_path}/out"))
    )
    assert set(
        collect_rows(text_records.read_score_records(spark, f"{tmp_path}/out"))
    ) == set(rows)


def test_edge_lists_round_trip(spark, tmp_path):
    rows = [(1, "007", " 7 ", 1 / 3), (1, "", 'a,"b"\nc', 0.0), (2, None, "#", None)]
    edge_csv.write_edge_lists(
        spark.createDataFrame(rows, SCHEMAS["sentence_edges"]), f"{tmp_path}/out"
    )
    assert set(collect_rows(edge_csv.read_edge_lists(spark, f"{tmp_path}/out"))) == set(
        rows
    )
