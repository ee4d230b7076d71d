"""Tests that streaming jobs keep exactly-once semantics after a crash between a batch's write and its commit."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq

from tabrisk.roles import Roles
from tabrisk.runtime import shared_folder
from tabrisk.sources.tables import SCHEMAS, read_table
from tabrisk.streaming import scores, survey
from tabrisk.streaming.replay import N_ARRIVAL_BATCHES, replay
from tests.checks import collect_tuples

ROLES = Roles("y", (), ("x",))


def delete_checkpoint_commit(job_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash just after its output was written."""
    for commit_file in (job_dir / "checkpoint" / "commits").iterdir():
        if commit_file.name.lstrip(".").split(".")[0] == str(batch_id):
            commit_file.unlink()


def test_upsert_scores_is_idempotent_on_batch_replay(spark, tmp_path):
    (tmp_path / "log").mkdir()
    schema = "score_id bigint, model_id bigint, response_id bigint, prob double"

    def ingest_batch(file_name, rows):
        columns = dict(zip(("score_id", "model_id", "response_id", "prob"), zip(*rows)))
        pq.write_table(pa.table(columns), tmp_path / "log" / file_name)
        job = scores.upsert_scores(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/log"), str(tmp_path)
        )
        job.catch_up()
        return collect_tuples(job.result())

    assert ingest_batch("first", [(5, 1, 1, 0.5), (5, 1, 1, 0.5), (6, 1, 2, 0.6)]) == [
        (1, 1, 5, 0.5, 1),
        (1, 2, 6, 0.6, 1),
    ]
    delete_checkpoint_commit(tmp_path, 0)
    assert ingest_batch("late", [(4, 1, 1, 0.4), (5, 1, 1, 0.5), (7, 1, 2, 7.0)]) == [
        (1, 1, 5, 0.5, 2),
        (1, 2, 7, None, 2),
    ]


def test_files_are_ingested_exactly_once_after_crash_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = survey.ingest_csv(spark, str(landing_dir), str(tmp_path), ROLES)
    # Synthetic input files; the first deliberately contains a malformed record.
    (landing_dir / "1.csv").write_text("y,x\n1,2\nbad,3\n")
    job.catch_up()
    delete_checkpoint_commit(tmp_path, 0)
    (landing_dir / "2.csv").write_text("x,y\n2,1\n")
    os.utime(landing_dir / "2.csv", (1e9, 1e9))
    job.catch_up()
    assert collect_tuples(job.result()) == [
        (1, 2, True, 1, 2),
        (1, 3, False, None, None),
        (2, 2, True, 1, 2),
    ]
    assert collect_tuples(survey.get_quarantine_table(spark, str(tmp_path)).read()) == [
        (1, 3, "bad,3", "not_a_number")
    ]


def test_scratch_files_do_not_accumulate_across_batches(spark, tmp_path):
    def list_scratch_files():
        return {
            path
            for path in Path(urlparse(shared_folder(spark)).path).rglob("*")
            if path.is_file()
        }

    for dir_name in ("landing", "log"):
        (tmp_path / dir_name).mkdir()
    for index in range(10):
        (tmp_path / "landing" / f"{index}.csv").write_text("y,x\n1,2\n")
        score = {"score_id": index, "model_id": 1, "response_id": index, "prob": 0.9}
        pq.write_table(pa.Table.from_pylist([score]), tmp_path / "log" / str(index))
    score_stream = spark.readStream.load(
        f"{tmp_path}/log", "parquet", SCHEMAS["model_scores"], maxFilesPerTrigger=1
    )
    labels_df = spark.range(10).selectExpr("id AS response_id", "int(id < 7) AS y")
    jobs = [
        survey.ingest_csv(
            spark,
            f"{tmp_path}/landing",
            f"{tmp_path}/records",
            ROLES,
            files_per_batch=1,
        ),
        scores.confusion_by_month(
            score_stream, labels_df, f"{tmp_path}/confusion", ROLES
        ),
    ]
    files_before = list_scratch_files()
    for query in [job.start(availableNow=True) for job in jobs]:
        query.awaitTermination()
        assert query.lastProgress.batchId == 9
    assert list_scratch_files() <= files_before
    assert jobs[0].result().count() == 10 and collect_tuples(
        jobs[1].result().select("tp", "fp")
    ) == [(7, 3)]


def test_replay_runs_multiple_batches_restarts_and_preserves_session_conf(
    spark, awkward_tables, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    started_streams = []

    def create_job(stream, job_dir):
        started_streams.append(stream)
        return survey.class_balance(stream, job_dir)

    counts_df = replay(
        create_job, str(tmp_path), read_table(spark, awkward_tables, "responses")
    )
    assert counts_df.selectExpr("sum(n_no + n_yes + n_unlabelled)").first()[0] == 1200
    assert (
        len(started_streams) == 2
        and len(list((tmp_path / "table").iterdir())) == N_ARRIVAL_BATCHES
    )
    assert spark.conf.getAll == original_conf
