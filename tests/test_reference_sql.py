"""Every report with reference SQL returns exactly what the SQL states, on the dirty sample folder."""

import pytest

from datasets import data_folder, needs_data
from compare import assert_same, duck_connection
from plenum import catalog
from plenum.catalog_sql import REFERENCE_SQL

pytestmark = needs_data


@pytest.fixture(scope="module")
def odd():
    folder = data_folder("odd")
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, odd, name):
    folder, con = odd
    assert_same(getattr(catalog, name)(spark, folder), con, REFERENCE_SQL[name])
