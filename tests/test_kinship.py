import pytest

from gravewise.operators.graph import follow_pointers
from gravewise.plans import kinship

from .conftest import data_dir
from .oracle import assert_same, duck

CASES = {
    "kinship_paths": (kinship.kinship_paths, kinship.KINSHIP_PATHS_SQL),
    "family_components": (kinship.family_components, kinship.FAMILY_COMPONENTS_SQL),
    "same_plot_relations": (kinship.same_plot_relations, kinship.SAME_PLOT_RELATIONS_SQL),
    "merged_person_profiles": (kinship.merged_person_profiles, kinship.MERGED_PERSON_PROFILES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_graph_equals_sql(spark, name, folder):
    fn, sql = CASES[name]
    root = data_dir(folder)
    assert_same(fn(spark, root), duck(root), sql)


def resolve(persons):
    nxt = dict(persons)
    out = {}
    for pid, m in persons:
        if m is None:
            out[pid] = (pid, 0, "live")
            continue
        seen, cur, depth = {pid}, m, 1
        while True:
            if cur not in nxt:
                out[pid] = (None, depth, "dangling")
                break
            if cur in seen:
                out[pid] = (None, depth, "cycle")
                break
            if nxt[cur] is None:
                out[pid] = (cur, depth, "merged")
                break
            seen.add(cur)
            cur, depth = nxt[cur], depth + 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_chains_equal_python(spark, folder):
    root = data_dir(folder)
    persons = duck(root).execute("select person_id, merge_into_id from persons").fetchall()
    want = resolve(persons)
    got = {r.person_id: (r.canonical_id, r.depth, r.status)
           for r in kinship.merge_canonical(spark, root).collect()}
    assert got == want


def test_merge_chain_hand_cases(spark):
    from gravewise.plans.kinship import merge_resolution
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 5), (6, 7), (7, 6), (8, 99), (9, 6), (10, 4)]
    df = spark.createDataFrame(rows, "person_id long, merge_into_id long")
    got = {r.person_id: (r.canonical_id, r.depth, r.status) for r in merge_resolution(df).collect()}
    assert got == resolve(rows)
    assert got[10] == (1, 4, "merged") and got[9] == (None, 3, "cycle") and got[8][2] == "dangling"


def test_relatives_graves_matches_paths(spark, sf_mid):
    from gravewise.sources.tables import Tables
    t = Tables(spark, sf_mid)
    pid = kinship.default_person(t.genealogy_links)
    rel = {(r.relative_id, r.hops) for r in kinship.kinship_paths(spark, sf_mid).collect()
           if r.person_id == pid}
    rows = kinship.relatives_graves(spark, sf_mid, pid).collect()
    con = duck(sf_mid)
    burials = con.execute("select person_id, burial_id from burials").fetchall()
    want = {b for p, b in burials if p in {r for r, _ in rel}}
    assert {r.burial_id for r in rows} == want
    assert all((r.relative_id, r.hops) in rel for r in rows)


def test_quality_report_counts(spark, sf_mid):
    got = {r.check_name: r.n for r in kinship.data_quality_report(spark, sf_mid).collect()}
    assert set(got) == set(kinship.QUALITY_CHECKS)
    con = duck(sf_mid)
    q = {
        "plot_no_coords": "select count(*) from plots where lat is null or lng is null",
        "burial_missing_person": "select count(*) from burials where person_id not in (select person_id from persons)",
        "burial_missing_plot": "select count(*) from burials where plot_id not in (select plot_id from plots)",
        "self_link": "select count(*) from genealogy_links where person_a_id = person_b_id",
        "bad_boundary": "select count(*) from sections where boundary is null or len(boundary) < 3",
        "reinterment": "select coalesce(sum(k), 0) from (select count(*) k from burials group by person_id, plot_id having count(*) > 1)",
        "duplicate_link": "select coalesce(sum(k), 0) from (select count(*) k from genealogy_links group by person_a_id, person_b_id having count(*) > 1)",
        "shared_findagrave": "select coalesce(sum(k), 0) from (select count(*) k from persons where findagrave_id is not null group by findagrave_id having count(*) > 1)",
        "plot_over_capacity": "select count(*) from plots p join (select plot_id, count(*) n from burials group by plot_id) b using (plot_id) where b.n > coalesce(p.capacity, 1)",
    }
    for name, sql in q.items():
        assert got[name] == con.execute(sql).fetchone()[0], name
    persons = con.execute("select person_id, merge_into_id from persons").fetchall()
    res = resolve(persons)
    assert got["merge_cycle"] == sum(1 for v in res.values() if v[2] == "cycle")
    assert got["merge_dangling"] == sum(1 for v in res.values() if v[2] == "dangling")


def test_long_chains_and_cycles_of_pointers(spark):
    """Chains of 1,000 hops, a long cycle with ways into it, and ends that lead nowhere."""
    follow = {i: i + 1 for i in range(1000)} | {1000: None, 2999: 77777}
    follow |= {2000 + i: 2001 + i for i in range(999)}
    follow |= {3000 + i: 3000 + (i + 1) % 30 for i in range(30)}
    follow |= {4000 + i: 4001 + i for i in range(70)} | {4070: 3005, 5000: 5000, 5001: 5000, 6000: None}

    def plain(node):
        seen, at, hops = {node}, follow[node], 1
        if at is None:
            return node, 0, "live"
        while at in follow and at not in seen and follow[at] is not None:
            seen.add(at)
            at, hops = follow[at], hops + 1
        if at not in follow:
            return None, hops, "dangling"
        return (None, hops, "cycle") if at in seen else (at, hops, "merged")

    nodes = spark.createDataFrame(list(follow.items()), "id long, next long")
    got = {r.id: (r.canonical_id, r.depth, r.status) for r in follow_pointers(nodes, "id", "next").collect()}
    assert got == {node: plain(node) for node in follow}
