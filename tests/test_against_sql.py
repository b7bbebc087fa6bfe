"""Every analysis that has a SQL restatement returns the same rows as DuckDB running it."""

import pytest

from hostlens.plans import (comparisons, covariates, exposure, findings, ports, protocols, reference_sql, report,
                            snapshot, vulnerabilities)
from sqlcheck import data_dir, diff, duck, rows_of_duck, rows_of_spark

MODULES = (snapshot, vulnerabilities, exposure, ports, protocols, covariates, report, findings,
           comparisons)
SQL = reference_sql()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


# The small scale, and the copy with NULLs, repeated rows and repeated keys.
SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def cons():
    return {scale: duck(data_dir(scale)) for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, cons, name, scale):
    df = job(name)(spark, data_dir(scale))
    cols, expected = rows_of_duck(cons[scale], SQL[name])
    assert df.columns == cols
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)
