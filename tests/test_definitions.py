"""Tests that compare each job with its reference SQL on sample, edge-case and empty tables."""

import pytest

from lowtide.catalog import jobs
from lowtide.definitions import has_definition
from tests.comparing import assert_matches_reference_sql
from tests.tables import write_tables

JOBS_WITH_REFERENCE_SQL = [name for name in jobs() if has_definition(name)]
JOBS_WITHOUT_REFERENCE_SQL = [name for name in jobs() if not has_definition(name)]


class ReferenceSqlTestBase:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, data_dir, side_by_side):
        return side_by_side(lambda name: jobs()[name](spark, data_dir).toArrow())

    @pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
    def test_job_matches_reference_sql(self, results, data_dir, name):
        assert_matches_reference_sql(results[name].result(), data_dir, name)


class TestSampleTables(ReferenceSqlTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, sample_dir):
        return sample_dir("sf0.001")


class TestAwkwardTablesAsIfLarge(ReferenceSqlTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, awkward_dir, as_if_large):
        return awkward_dir


class TestEmptyTables(ReferenceSqlTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        return write_tables(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_SQL)
    def test_job_without_reference_sql_returns_no_rows(self, results, name):
        assert len(results[name].result()) == 0
