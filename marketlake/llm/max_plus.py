"""Sparse transfer matrices for blocks of text, and their associative max-plus product.

The state at a block boundary is the piece covering the preceding character, represented by its
character counts before and after the boundary. A matrix entry is the maximum weight of a path
through the block from an entry state to an exit state.
"""

State = tuple[int, int]
# The finite entries, each as `(*entry state, *exit state, weight)`.
Transfer = list[tuple[int, int, int, int, float]]
# Entry state -> exit state -> (best weight, binary tree of intermediate states).
_Matrix = dict[State, dict[State, tuple[float, tuple]]]


def combine_transfers(transfers: list[Transfer]) -> Transfer:
    """Multiply the transfer matrices of consecutive blocks into one."""
    rows = _product_tree(transfers).items()
    return [
        (*entry_state, *exit_state, best[0])
        for entry_state, row in rows
        for exit_state, best in row.items()
    ]


def boundary_states(transfers: list[Transfer]) -> list[State]:
    """Return the states between consecutive blocks on the best path through a complete text."""
    [paths_by_exit] = _product_tree(transfers).values()

    def flatten(tree: tuple) -> list[State]:
        return [*flatten(tree[0]), tree[1], *flatten(tree[2])] if tree else []

    return flatten(max(paths_by_exit.values(), key=lambda path: path[0])[1])


def _product_tree(transfers: list[Transfer]) -> _Matrix:
    level = [_transfer_to_matrix(transfer) for transfer in transfers]
    while len(level) > 1:
        level = [*map(_product, level[::2], level[1::2]), *level[len(level) // 2 * 2 :]]
    return level[0]


def _product(left: _Matrix, right: _Matrix) -> _Matrix:
    product: _Matrix = {entry_state: {} for entry_state in left}
    for entry_state, row in product.items():
        for mid_state, (left_weight, left_tree) in left[entry_state].items():
            for exit_state, (right_weight, right_tree) in right.get(
                mid_state, {}
            ).items():
                if (
                    exit_state not in row
                    or left_weight + right_weight > row[exit_state][0]
                ):
                    row[exit_state] = left_weight + right_weight, (
                        left_tree,
                        mid_state,
                        right_tree,
                    )
    return product


def _transfer_to_matrix(transfer: Transfer) -> _Matrix:
    matrix: _Matrix = {}
    for *states, weight in transfer:
        entry_state = tuple(map(int, states[:2]))
        exit_state = tuple(map(int, states[2:]))
        matrix.setdefault(entry_state, {})[exit_state] = weight, ()
    return matrix
