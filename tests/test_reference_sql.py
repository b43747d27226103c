"""Every analysis with reference SQL returns the same rows as that SQL, on clean and on dirty tables."""

import pytest

from cadenza import jobs
from cadenza.operators import reference_sql, reference_sql_names
from tests.compare import duck_over, rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, root)
    expected = duck_over(root).execute(reference_sql(name)).fetchall()
    cols = [d[0] for d in duck_over(root).execute(reference_sql(name)).description]
    assert df.columns == cols
    assert rows(df.collect()) == rows(expected)
