"""Test the command-line interface for the training-data jobs."""

from clientela.llm.__main__ import main
from clientela.llm.queries import read_table


def test_job_writes_output(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "examples")
    main(["chat_examples", "--data", sample_dir, "--out", output_path])
    replies_df = read_table(spark, sample_dir, "conversations").where(
        "role = 'assistant'"
    )
    assert spark.read.parquet(output_path).count() == replies_df.count()
