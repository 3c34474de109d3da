"""Groups of similar supplier names equal those found by comparing every pair (made-up names)."""

import itertools
import random

from spendlens.operators.suppliers import core_name, duplicate_suppliers

SCHEMA = "supplier_id string, supplier_name string, line_spend double"


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(rows):
    group = {r[:2]: {r[:2]} for r in rows if r[1].strip()}
    for a, b in itertools.combinations(list(group), 2):
        if _one_apart(a[1], b[1]) and group[a] is not group[b]:
            group[a] |= group[b]
            for member in group[b]:
                group[member] = group[a]
    return {(s, n, min(g)[0], len(g)) for (s, n), g in group.items() if len(g) > 1}


def test_core_names(spark):
    names = [("Mika Werkstoffe S.A. de C.V.", "mika werkstoffe"), ("Helka Systems A.Ş.", "helka systems"),
             ("Norbri – Nord  2 sp. z o.o.", "norbri nord 2"), ("Co. Ltd", ""), (None, "")]
    df = spark.createDataFrame(names, "name string, expected string")
    assert df.where(core_name(df.name) != df.expected).count() == 0


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    names = {"".join(rng.choice("xyq") for _ in range(rng.randint(1, 7))) for _ in range(60)}
    rows = [(f"S{rng.randint(1, 40):02d}", n, 10.0) for n in sorted(names)]
    rows += [("S50", "chain", 1.0), ("S49", "chains", 2.0), ("S48", "chainsw", 4.0), ("S60", "alone here", 1.0), ("S61", "  ", 1.0)]
    got = duplicate_suppliers(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()
    assert {(r["supplier_id"], r["supplier_name"], r["group_id"], r["group_size"]) for r in got} == _expected(rows)
    assert {(r["group_id"], r["group_spend"]) for r in got if r["supplier_name"].startswith("chain")} == {("S48", 7.0)}
    assert duplicate_suppliers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_names_are_not_gathered_to_be_joined(spark, capsys):
    rows = [("S1", "chain", 1.0), ("S2", "chains", 2.0)]
    duplicate_suppliers(spark.createDataFrame(rows, SCHEMA)).explain()
    assert "Broadcast" not in capsys.readouterr().out
