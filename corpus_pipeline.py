"""Five-stage pipeline that builds a training mix from raw documents. Each stage consumes the previous stage's output.

A stage takes the Spark session, its input documents and the corpus directory, which also contains ``labels`` and
``benchmark``. All stages but the last preserve the input columns. Null and empty texts pass every filter but are
excluded from the mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from gistmill.llm.decontamination import drop_contaminated
from gistmill.llm.line_dedup import remove_repeated_runs
from gistmill.llm.mixing import mix_sources
from gistmill.llm.near_dedup import drop_near_duplicates
from gistmill.llm.queries import DEFAULT_MIX, read_table, toxicity_model
from gistmill.llm.toxicity import drop_toxic
from gistmill.operators.skew import repartition_small_input
from gistmill.sources.tables import write_table
from gistmill.workspace import new_scratch_path, temporary_tables


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus's labelled documents."""
    model = toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate lines, update ``n_chars`` and drop documents that become blank."""
    deduped_df = remove_repeated_runs(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    has_removed_lines = col("n_lines_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(has_removed_lines, text_length).otherwise(col("row.n_chars")),
        )
    return (
        deduped_df.filter(~has_removed_lines | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target; ``copy_no`` distinguishes copies of a document."""
    return mix_sources(docs, DEFAULT_MIX)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = write_table(
                stage(spark, repartition_small_input(docs), sf_dir),
                new_scratch_path(spark, name),
            )
    return docs
