"""Tests that streaming many small files uses few tasks, since each task reports metrics to the driver."""

from gistmill.sources.article_csv import get_small_file_settings, stream_files
from gistmill.streaming.articles import CsvSummaryJob
from tests.support import get_max_stage_tasks


def test_no_stage_runs_one_task_per_file(spark, analyzer, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for i in range(100):
        (input_dir / f"{i}.csv").write_text(
            "headline,title,text\nOil,,Oil fell. Oil rose.\n"
        )
    original_conf = {
        name: spark.conf.get(name) for name in get_small_file_settings(spark)
    }
    job = CsvSummaryJob(spark, f"{tmp_path}/job", analyzer)
    file_stream = stream_files(spark, str(input_dir))
    query = job.start(file_stream, availableNow=True)
    query.awaitTermination()
    assert job.result().count() == 100
    assert (
        get_max_stage_tasks(spark, query.runId)
        <= 2 * spark.sparkContext.defaultParallelism
    )
    assert file_stream.sparkSession is spark
    assert {name: spark.conf.get(name) for name in original_conf} == original_conf
