import pytest

from tests.llm.corpus import make_edge_case_documents, write_documents


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, data_dir, tmp_path):
    """Return a directory with a documents table. The edge-case corpus uses large-data plans."""
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    if request.param == "empty":
        return write_documents(tmp_path, [])
    request.getfixturevalue("as_if_large")
    return write_documents(tmp_path, make_edge_case_documents())
