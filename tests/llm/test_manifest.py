"""Tests for Merkle manifests and inclusion proofs. The modified rows are synthetic."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up_texts import EDGE_CASE_TEXTS
from tests.made_up_data import make_arrow_table
from wordcast.llm.manifest import ROOT_NODE, build_manifest, read_manifest
from wordcast.llm.manifest_proofs import find_missing_ids, verify_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# The two non-ASCII values sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
LANGUAGES = [None, "", "Z", "de", "de", "～", "\U0001f600", *["en"] * 30]
DOCS = [
    (
        7 * n - 40,
        None if n % 5 else "-",
        lang,
        None if n % 9 == 8 else n,
        EDGE_CASE_TEXTS[n % 11],
    )
    for n, lang in enumerate(LANGUAGES)
]
DOCS += [
    (None, "s", "de", 1, "no id"),
    (900, "s", "en", 1, "one"),
    (900, "s", "en", 1, "other"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifests") / "first")
    docs = spark.createDataFrame(make_arrow_table(SCHEMA, DOCS[::-1]))
    build_manifest(
        docs.selectExpr("*", "1 AS node", "2 AS digest", "3 AS id"), output=path
    )
    return path


@pytest.mark.parametrize(
    ("levels_per_step", "broadcast_depth"), [(1, 16), (2, 3), (8, 16)]
)
def test_proofs_match_reference_merkle_tree(
    spark, table, configure, monkeypatch, folder, levels_per_step, broadcast_depth
):
    monkeypatch.setattr(
        "wordcast.llm.manifest_proofs._BROADCAST_DEPTH", broadcast_depth
    )
    configure({"spark.sql.cteRecursionRowLimit": "10"})
    result_df = verify_rows(
        table(SCHEMA, DOCS), read_manifest(spark, folder), levels_per_step
    )
    assert "UnionLoop" in result_df._jdf.queryExecution().executedPlan().toString()
    expected = [(*row, row[3], True) for row in brute_force.merkle_proofs(DOCS)]
    assert_same_rows(collect_rows(result_df), expected)


def test_detects_modified_inserted_and_deleted_rows(
    spark, table, folder, as_on_a_cluster
):
    manifest = read_manifest(spark, folder)
    reference_proofs = brute_force.merkle_proofs(DOCS)
    modified_rows = [
        (*DOCS[0][:4], ""),
        (*DOCS[3][:2], "en", *DOCS[3][3:]),
        (*DOCS[8][:4], DOCS[8][4][:-1] + "b"),
    ]
    docs = table(
        SCHEMA, [*modified_rows, DOCS[1], DOCS[1], (5000, "s", "en", 3, "new")]
    )
    expected = [(5000, None, None, manifest.root, None, None, False)]
    for row in [*modified_rows, DOCS[1], DOCS[1]]:
        entry = next(entry for entry in reference_proofs if entry[0] == row[0])
        expected.append(
            (
                *entry,
                brute_force.compute_merkle_root(brute_force.leaf_of(row), entry[4]),
                row in DOCS,
            )
        )
    result_df = verify_rows(
        docs.selectExpr("*", "0 AS entry", "0 AS proof"), manifest, 3
    )
    assert_same_rows(collect_rows(result_df), expected)
    deleted_ids = [row[:1] for n, row in enumerate(DOCS) if n not in (0, 1, 3, 8)]
    assert_same_rows(collect_rows(find_missing_ids(docs, manifest)), deleted_ids)


def test_parent_digest_is_hash_of_child_digests(spark, table, folder):
    nodes = sorted(
        read_manifest(spark, folder).nodes.collect(), key=lambda row: row.node
    )
    assert [row.node for row in nodes if row.parent is None] == [ROOT_NODE]
    for node in nodes:
        child_digests = [row.digest.hex() for row in nodes if row.parent == node.node]
        assert not child_digests or node.digest.hex() == brute_force.sha256_hex(
            *child_digests
        )
    with pytest.raises(FileExistsError):
        build_manifest(table(SCHEMA, DOCS), output=folder)


@pytest.mark.parametrize("n_copies", [1, 3])
def test_single_leaf_is_root_and_duplicate_rows_share_first_proof(table, n_copies):
    docs = table(SCHEMA, DOCS[:1] * n_copies)
    first_proof = brute_force.merkle_proofs(DOCS[:1] * n_copies)[0]
    result_df = verify_rows(docs, build_manifest(docs), levels_per_step=2)
    assert collect_rows(result_df) == [(*first_proof, first_proof[3], True)] * n_copies


def test_empty_manifest_has_no_root_and_verifies_no_rows(table):
    manifest = build_manifest(table(SCHEMA, []))
    assert (manifest.root, manifest.n_rows) == (None, 0)
    assert verify_rows(table(SCHEMA, []), manifest).isEmpty()
    result_df = verify_rows(table(SCHEMA, DOCS[:1]), manifest, levels_per_step=1)
    assert collect_rows(result_df) == [(DOCS[0][0], *[None] * 5, False)]
