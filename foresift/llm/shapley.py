"""Shapley values as the solution of a constrained least-squares problem, in exact arithmetic.

Shapley values are the coefficients of the additive model that best fits all coalition payoffs
under the Shapley kernel, constrained to sum to the payoff of the grand coalition (Charnes et al.,
1988; Lundberg and Lee, 2017). A coalition is a bitmask with bit i set if player i is a member.
"""

import math
from fractions import Fraction

Matrix = list[list[Fraction]]


def _shapley_kernel_weight(n_players: int, size: int) -> Fraction:
    return Fraction(
        n_players - 1, math.comb(n_players, size) * size * (n_players - size)
    )


def _solve_linear_system(rows: Matrix) -> Matrix:
    """Solve a nonsingular system, given as an augmented matrix, by Gauss-Jordan elimination."""
    for column in range(len(rows)):
        pivot_idx = next(i for i in range(column, len(rows)) if rows[i][column])
        rows[column], rows[pivot_idx] = rows[pivot_idx], rows[column]
        pivot_row = [value / rows[column][column] for value in rows[column]]
        rows = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[column] = pivot_row
    return [row[len(rows) :] for row in rows]


def shapley_weights(n_players: int) -> Matrix:
    """Return the weight of each coalition's payoff in each player's Shapley value.

    The normal equations are linear in the payoffs, so they are solved once, with one right-hand
    side per coalition, and the solution can be reused across games. The empty coalition has
    payoff 0.
    """
    grand_coalition = (1 << n_players) - 1
    players = range(n_players)
    # The unknowns are the Shapley values and a Lagrange multiplier; the last row is the constraint.
    n_unknowns = n_players + 1
    rows = [
        [Fraction(0)] * (n_unknowns + grand_coalition + 1) for _ in range(n_unknowns)
    ]
    for coalition in range(1, grand_coalition):
        members = [player for player in players if coalition >> player & 1]
        for player in members:
            for column in (*members, n_unknowns + coalition):
                rows[player][column] += _shapley_kernel_weight(n_players, len(members))
    for player in players:
        rows[player][n_players] = rows[n_players][player] = Fraction(1)
    rows[n_players][n_unknowns + grand_coalition] = Fraction(1)
    return _solve_linear_system(rows)[:n_players]
