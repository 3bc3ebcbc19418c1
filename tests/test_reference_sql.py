"""Each analysis against its reference SQL, on the sf0.01 tables and on the odd-rows tables."""

import os

import pytest

from cardlens.plans import analyses as A
from cardlens.sources.rates import RateConflictError
from tests.compare import duck


@pytest.fixture(scope="module")
def settled(odd, tmp_path_factory):
    """The odd-rows tables with the smallest of the rate rows that share a date."""
    folder = tmp_path_factory.mktemp("settled")
    for name in os.listdir(odd):
        if name != "fx_rates.parquet":
            (folder / name).symlink_to(os.path.join(odd, name))
    duck(odd).execute("COPY (SELECT * FROM fx_rates QUALIFY dense_rank() OVER (PARTITION BY date ORDER BY fx_rates) = 1) "
                      f"TO '{folder}/fx_rates.parquet' (FORMAT parquet)")
    return str(folder)


def test_conflicting_rates_are_refused(spark, odd):
    con = duck(odd)
    if con.execute("SELECT date FROM (SELECT DISTINCT * FROM fx_rates) GROUP BY date HAVING count(*) > 1").fetchall():
        with pytest.raises(RateConflictError):
            A.convert_to_usd(spark, odd).collect()
