import pytest

from gravewise.plans import monitoring as m

from .conftest import data_dir
from .oracle import assert_same, duck

CASES = {
    "replica_last_state": (m.replica_last_state, m.REPLICA_LAST_STATE_SQL),
    "lag_alert_onsets": (m.lag_alert_onsets, m.LAG_ALERT_ONSETS_SQL),
    "replica_lsn_asof": (m.replica_lsn_asof, m.REPLICA_LSN_ASOF_SQL),
    "replica_lag_monitor": (m.replica_lag_monitor, m.REPLICA_LAG_MONITOR_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_monitoring_equals_sql(spark, name, folder):
    fn, sql = CASES[name]
    root = data_dir(folder)
    assert_same(fn(spark, root), duck(root), sql)
