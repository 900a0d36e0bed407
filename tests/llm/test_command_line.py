from farelake.__main__ import main
from farelake.llm.__main__ import COMMANDS
from tests.support.compare import rows


def test_command_writes_output_to_result_dir(spark, documents, tmp_path):
    documents(["same", "same"]).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        ["exact_copies", str(tmp_path), "--result-dir", str(tmp_path / "result")],
        COMMANDS,
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "result")).select("doc_id", "kept")
    ) == [(0, True), (1, False)]
