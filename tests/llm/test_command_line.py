"""Tests for running a corpus query by name from the command line."""

from orderlens.llm.__main__ import main
from tests.llm.corpus import index_by_doc_id, make_doc, write_corpus


def test_writes_query_result_to_output_directory(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[make_doc(1, "Released under the MIT License.")]
    )
    main(["license_labels", data_dir, str(tmp_path / "out")])
    assert index_by_doc_id(spark.read.parquet(str(tmp_path / "out")), "labels") == {
        1: "mit"
    }
