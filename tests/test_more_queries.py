"""More queries against plain-Python recomputations."""

import math
import re

import pytest

from gravewise.plans import  search

from .conftest import data_dir
from .oracle import duck
from .test_search import expected_names

FOLDERS = ["sf0.01", "odd"]


def key(x):
    return re.sub(r"\s+", " ", x.strip()).lower() if x is not None else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_grave_finder(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    ranked = expected_names(con, "Falcor", 20)
    locs = {r[0]: r[1:] for r in con.execute("""
        select b.burial_id, b.person_id, s.cemetery_id,
          case when h.latitude is not null and h.longitude is not null then h.latitude
               when p.lat is not null and p.lng is not null then p.lat
               when c.lat is not null and c.lng is not null then c.lat end,
          case when h.latitude is not null and h.longitude is not null then 'headstone'
               when p.lat is not null and p.lng is not null then 'plot'
               when c.lat is not null and c.lng is not null then 'cemetery' end
        from burials b left join headstones h on h.headstone_id = b.headstone_id
        left join plots p on p.plot_id = b.plot_id left join sections s on s.section_id = p.section_id
        left join cemeteries c on c.cemetery_id = s.cemetery_id""").fetchall()}
    want = set()
    for rank, pid, score in ranked:
        mine = [(bid, v) for bid, v in locs.items() if v[0] == pid]
        if not mine:
            want.add((rank, pid, None, None, None, None))
        for bid, (_, cem, lat, src) in mine:
            want.add((rank, pid, bid, cem, lat, src))
    got = {(r.rank, r.person_id, r.burial_id, r.cemetery_id, r.lat, r.source)
           for r in search.grave_finder(spark, root, "Falcor").collect()}
    assert got == want
