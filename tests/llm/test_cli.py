"""Tests for the corpus CLI. The WARC records and their corruption are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from meteolake.llm.cli import main
from tests.llm.support import make_documents_df, values
from tests.llm.test_fixity import flip_bit, record


@pytest.mark.parametrize(
    "query, column, expected",
    [
        ("quality_rules", "n_words", [(0,), (2,)]),
        ("packed_sequences", "doc_ids", [([1, 2],)]),
    ],
)
def test_query_writes_output_and_refuses_to_overwrite(
    spark, tmp_path, query, column, expected
):
    make_documents_df(spark, [(1, "two words"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = [query, f"--tables={tmp_path}", f"--output={tmp_path}/result"]
    assert main(argv) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert values(spark.read.parquet(f"{tmp_path}/result"), column) == expected


@pytest.mark.parametrize("damaged", [False, True])
def test_audit_exits_with_1_on_corruption(spark, tmp_path, damaged):
    intact = record("a") + record("b")
    contents = {
        "trusted": intact,
        "checked": flip_bit(intact, 200) if damaged else intact,
    }
    for name, content in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "pages.warc").write_bytes(content)
    path_args = [f"--{name}={tmp_path}/{name}" for name in (*contents, "output")]
    assert main(["audit", *path_args]) == damaged
    findings = values(spark.read.parquet(f"{tmp_path}/output"), "record_id", "problem")
    assert findings == [("a", "altered")] * damaged
