"""Test that a job catching up on a backlog increases the number of tasks rather than their size."""

from kinfold.sources.storage import Folder
from kinfold.sources.tables import stream_table
from kinfold.streaming.job import StreamJob


def test_resumed_job_reads_backlog_in_bounded_partitions(spark, folder):
    session = spark.newSession()
    num_files = 3 * spark.sparkContext.defaultParallelism
    batch_stats = []
    folder = Folder(session, folder.path)
    for run_index in range(2):
        session.range(num_files * 100, numPartitions=num_files).write.mode(
            "append"
        ).parquet((folder / "inbox").path)
        session.conf.set(
            "spark.kinfold.replayTaskBytes",
            2 * (folder / "inbox").size() // num_files // (run_index + 1),
        )
        job = StreamJob(folder / "progress")
        stream = stream_table(folder / "inbox", "id BIGINT")
        job.add(
            "count",
            stream,
            lambda df, _: batch_stats.append((df.count(), df.rdd.getNumPartitions())),
        )
        job.run_available()
    assert batch_stats == [(num_files * 100, num_files)] * 2
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None
