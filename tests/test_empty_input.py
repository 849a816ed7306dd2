import pytest

from tests.checking import collect_rows, side_by_side
from tests.records import write_data_folder
from triplake.catalog import all_queries


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_dir = write_data_folder(tmp_path_factory.mktemp("empty"))
    with side_by_side(
        request, lambda name: collect_rows(all_queries()[name].run(spark, empty_dir))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", all_queries())
def test_empty_input_produces_empty_result(request, results, name):
    rows = results[request.node.name].result()

    if name == "lake_full_run":
        assert [row[2:] for row in rows] == [(0, 0)] * 6
    else:
        assert rows == []
