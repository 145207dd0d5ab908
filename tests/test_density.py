import random
from fractions import Fraction

from sparkmine.operators import density as ops
from sparkmine.plans import density, reference_sql
from sparkmine.runtime import StepStore
from tests.conftest import assert_frames_match, duck_query


def _brute_peel(edges, eps):
    verts = {v for e in edges for v in e}
    s, sets = set(verts), [set(verts)]
    while s:
        inside = [e for e in edges if e[0] in s and e[1] in s]
        deg = {v: 0 for v in s}
        for a, b in inside:
            deg[a] += 1
            deg[b] += 1
        bound = 2 * Fraction(str(1 + eps)) * Fraction(len(inside), len(s))
        s = {v for v in s if deg[v] > bound}
        sets.append(set(s))
    dens = [Fraction(len([e for e in edges if e[0] in x and e[1] in x]), len(x)) if x else Fraction(0) for x in sets]
    best = max(range(len(sets)), key=lambda i: (dens[i], -i))
    return sets[best], len(sets) - 1


def test_peeling_matches_brute_force(spark, scratch_dir):
    rng = random.Random(7)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(150)]
    edges += [(a, b) for a in range(5) for b in range(a + 1, 5)] * 3  # a planted dense core
    edges = [(min(a, b), max(a, b)) for a, b in edges]
    df = spark.createDataFrame(edges, "lo long, hi long")
    for eps in (0.0, 0.5):
        runs, removed = ops.peel(df, [eps], StepStore(spark, f"{scratch_dir}/e{eps}"))
        best = {r["id"] for r in ops.densest_set(removed, 0, runs[0]).collect()}
        want, passes = _brute_peel(edges, eps)
        assert best == want
        assert runs[0].passes == passes


def test_matches_reference_sql(spark, sf001):
    for name, keys in (("induced_degrees", ["id"]), ("subgraph_density", ["n_vertices"])):
        assert_frames_match(getattr(density, name)(spark, sf001).toPandas(), duck_query(sf001, reference_sql(name)), keys)


def test_trace_and_resume(spark, sf0001, scratch_dir):
    edges = density.contact_edges(spark, sf0001)
    first = density.run_densest_subgraph(edges, 0.05, scratch_dir).toPandas()
    again = density.run_densest_subgraph(edges, 0.05, scratch_dir).toPandas()
    assert sorted(first["id"]) == sorted(again["id"])
    trace = spark.read.parquet(f"{scratch_dir}/trace").orderBy("iteration").toPandas()
    assert trace["n_vertices"].iloc[-1] == 0
    assert (trace["degree_sum"] % 2 == 0).all()


def test_start_set_restricts_the_graph(spark, scratch_dir):
    edges = [(a, b) for a in range(4) for b in range(a + 1, 4)] + [(4, 5), (3, 4)]
    df = spark.createDataFrame(edges, "lo long, hi long")
    start = spark.createDataFrame([(i,) for i in (2, 3, 4, 5, 99)], "id long")
    runs, removed = ops.peel(df, [0.0], StepStore(spark, scratch_dir), vertices=start)
    assert (runs[0].n0, runs[0].e0) == (5, 3)  # (2,3), (3,4), (4,5); vertex 99 is isolated
    assert removed.filter("id = 99").first()["removed_at"] == 1


def test_peeling_takes_any_epsilon_and_no_edges(spark, scratch_dir):
    from sparkmine.operators.density import peel
    from sparkmine.runtime import StepStore

    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4)], "lo long, hi long")
    runs, _ = peel(edges, [0.14, 1 / 3], StepStore(spark, f"{scratch_dir}/some"))
    assert all(r.size_edges(r.passes)[0] == 0 for r in runs)
    runs, removed = peel(edges.limit(0), [0.14], StepStore(spark, f"{scratch_dir}/none"))
    assert runs[0].passes == 0 and removed.count() == 0
