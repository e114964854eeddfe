"""The manifest compared with a tree that is built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from dimforge.llm.manifest import folded, leaf_digest, path_digest, sealed


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and the siblings on the way from each leaf."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 3 * 3
            siblings[leaf] += "".join(nodes[run:i] + nodes[i + 1:run + 3])
            at[leaf] = i // 3
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def expected(rows):
    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf_of(doc_id, source, text)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[s])]) for s in order]
    root, above = tree([top for top, _ in trees])
    return sorted((leaf, top, root, digest(path + over)) for s, (top, paths), over in zip(order, trees, above)
                  for (*_, leaf), path in zip(sorted(groups[s]), paths))


def made_rows():
    """One source of many blocks, small ones around the size of a run, a null one, and repeated rows."""
    rows = [(i, "large", f"text {i}") for i in range(1000)]
    rows += [(2000 + i * 10 + k, f"s{i}", f"t{k}\n") for i in range(1, 6) for k in range(i)]
    rows += [(3000, None, None), (3001, None, ""), (3002, "é", "x" * 200_000)]
    return rows + [(None, "s4", "no id"), (5, "large", "text 5"), (5, "large", "text 5"), (5, "large", "another")]


def leaves(spark, rows):
    # ``digest``, ``place`` and ``row`` are also names that the manifest uses inside.
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return docs.select("*", leaf_digest(*map(F.col, docs.columns)).alias("leaf"),
                       F.lit(1).alias("digest"), F.lit(2).alias("place"), F.lit(3).alias("row"))


def test_every_leaf_has_the_root_and_siblings_of_a_plain_tree(spark):
    rows = made_rows()
    got = sealed(leaves(spark, rows)).select("leaf", "subroot", "root", path_digest().alias("proof"), "row").collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert {r.row for r in got} == {3}


def test_a_changed_document_leads_to_another_root(spark):
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = sealed(leaves(spark, made_rows()).withColumn("received", leaf_digest(F.col("doc_id"), F.col("source"), received)))
    for r in rows.select("doc_id", "text", "root", folded("leaf").alias("own"), folded("received").alias("other")).collect():
        changed = r.doc_id is not None and r.doc_id % 2 == 0 and "\n" in (r.text or "")
        assert r.own == r.root and (r.other != r.root) == changed


def test_one_leaf_is_its_own_root_and_no_leaf_gives_none(spark):
    only = sealed(leaves(spark, [(1, "a", "b")])).first()
    assert only.root == only.subroot == only.leaf and only.path == []
    assert sealed(leaves(spark, [])).collect() == []
