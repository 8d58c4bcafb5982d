import hashlib
import zlib

from txnrisk.llm import manifest, queries


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The top of a tree, and each leaf's siblings from its own level upwards, as (left, right)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for place in run:
                for leaf in members[place]:
                    paths[leaf].append(("".join(nodes[run[0]:place]), "".join(nodes[place + 1:run[-1] + 1])))
        nodes, members = [digest(*nodes[r[0]:r[-1] + 1]) for r in runs], [sum(members[r[0]:r[-1] + 1], []) for r in runs]
    return nodes[0], paths


def check(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, root string").write.parquet(f"{folder}/documents.parquet")
    trees, want = {}, {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0], digest(*map(written, row[:5])), row[4]))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf for _, leaf, _ in sorted(trees[s])]) for s in order}
    root, over = climb([tops[s][0] for s in order])
    for s, above in zip(order, over):
        for (doc, leaf, text), path in zip(sorted(trees[s]), tops[s][1]):
            changed = zlib.crc32(str(doc).encode()) % 5 == 0 and text is not None and any("A" <= c <= "Z" for c in text)
            want[doc] = (leaf, tops[s][0], root, digest(*(left + right for left, right in path + above)), not changed)
    got = queries.prove_documents(spark, str(folder)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == want and len(got) == len(rows)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_proofs_match_a_plain_tree(spark, tmp_path):
    rows = [(i * 7 % 1009, ["web", "books", None, "é", ""][min(i % 11, 4) if i < 300 else 0], "en", 3, f"Text {i} É" if i % 3 else None, "x") for i in range(1009)]
    check(spark, tmp_path, [*rows, (5000, "one row", None, None, "", None)])


def test_trees_higher_than_a_block(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 16)
    check(spark, tmp_path, [(i, f"s{i % 40}" if i < 60 else "hot", "de", i, f"Row {i}", None) for i in range(700)])


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", "d1"), (1, "a", "d1"), (None, None, "d2")], "id long, source string, digest string")
    got = manifest.merkle_manifest(rows, "source", "id").collect()
    assert sorted(r.digest for r in got) == ["d1", "d1", "d2"] and {r.root for r in got} == {digest("d2", digest("d1", "d1"))}
    assert manifest.merkle_manifest(rows.limit(0), "source", "id").count() == 0
