-- The cube face, column i and row j of every `cell_id` in `cells`. The Hilbert curve is undone
-- level by level; the lists hold the quadrant by orientation and position, and the turn by position.
SELECT cell_id, face, square.i, square.j
FROM (
    SELECT cell_id, cell >> 30 AS face, list_reduce(
        [{i: 0::BIGINT, j: 0::BIGINT, n: (cell >> (2 * k)) & 3} FOR k IN range(14, -1, -1)],
        lambda state, step: {
            i: 2 * state.i + [0, 1, 3, 2, 0, 2, 3, 1, 3, 2, 0, 1, 3, 1, 0, 2][4 * state.n + step.n + 1] // 2,
            j: 2 * state.j + [0, 1, 3, 2, 0, 2, 3, 1, 3, 2, 0, 1, 3, 1, 0, 2][4 * state.n + step.n + 1] % 2,
            n: xor(state.n, [1, 0, 0, 3][step.n + 1])},
        {i: 0::BIGINT, j: 0::BIGINT, n: (cell >> 30) % 2}) AS square
    FROM (SELECT DISTINCT cell_id, (cell_id::HUGEINT >> 31)::BIGINT AS cell FROM cells)
    WHERE cell_id IS NOT NULL
)
