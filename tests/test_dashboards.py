from gravewise.plans import dashboards as d

from .oracle import assert_same, duck


def test_cemetery_summary_matches_sql(spark, sf_mid):
    df = d.cemetery_summary(spark, sf_mid)
    assert df.columns == ["cemetery_id", "name", "deceased", "latest_death"]
    assert_same(df, duck(sf_mid), d.CEMETERY_SUMMARY_SQL)


def test_cemetery_summary_keeps_empty_open_sites(spark, sf_small):
    rows = d.cemetery_summary(spark, sf_small).collect()
    assert all(r.deceased >= 0 for r in rows)
    assert len({r.cemetery_id for r in rows}) == len(rows)
