import pytest

from tallyhouse.warehouse import TableMissingError
from tallyhouse.warehouse.rotation import promote_table
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df

ROLES = ("incoming", "live", "previous")


@pytest.fixture
def tables(spark, warehouse):
    return [
        warehouse.table(role).create(create_df(spark, "was string", [(role,)]))
        for role in ROLES
    ]


@pytest.mark.parametrize("stopped_halfway", [False, True])
def test_promote_moves_incoming_to_live_and_live_to_previous(tables, stopped_halfway):
    incoming, live, previous = tables
    if stopped_halfway:
        previous.drop()
        live.rename(previous.name)
    promote_table(incoming, live, previous)
    assert not incoming.exists()
    assert_rows_equal(live.read(), [("incoming",)])
    assert_rows_equal(previous.read(), [("live",)])


def test_promote_without_incoming_table_raises_and_drops_nothing(tables):
    incoming, live, previous = tables
    incoming.drop()
    with pytest.raises(TableMissingError):
        promote_table(incoming, live, previous)
    assert_rows_equal(live.read(), [("live",)])
    assert_rows_equal(previous.read(), [("previous",)])
