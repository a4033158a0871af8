"""Pure-Python reference implementation of the Merkle manifest."""

import hashlib

import pyarrow as pa


def build_document_table(rows: list[tuple]) -> pa.Table:
    column_types = {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    schema = pa.schema(column_types | {"text": pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_from_proof(leaf: str, proof: list[dict]) -> str:
    for step in proof:
        leaf = digest(step["left"], leaf, step["right"])
    return leaf


def compute_reference_proofs(rows: list[tuple], fan_out: int = 16) -> list[tuple]:
    """Return the id, leaf, subroot, root and proof of each row. Rows use the ``build_document_table`` schema."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    subtrees = [
        _build_merkle_tree([leaf_of(row) for row in group], fan_out) for group in groups
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row[0], leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def _build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[dict]]]:
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
    ]
    root, parent_proofs = _build_merkle_tree(
        [digest(*siblings) for siblings in sibling_groups], fan_out
    )
    return root, [
        [{"left": "".join(siblings[:i]), "right": "".join(siblings[i + 1 :])}, *proof]
        for siblings, proof in zip(sibling_groups, parent_proofs)
        for i in range(len(siblings))
    ]
