"""Test that query planning stays fast as checks are added to a relation. All trips are synthetic."""

from meterhouse.quality import checks
from tests.city import make_trip

THRESHOLD_CHECKS = [
    checks.Expression("raw_trips", f"below_{n}", f"extra < {n}") for n in range(40)
]


def most_constraints(plan) -> int:
    """Return the maximum number of optimizer constraints on any node of a logical plan."""
    children = (plan.children().apply(n) for n in range(plan.children().size()))
    return max([plan.validConstraints().size(), *map(most_constraints, children)])


def test_plan_constraints_do_not_grow_exponentially_with_row_checks(layers_of):
    layers = layers_of(
        [
            make_trip(extra=-1.0),
            make_trip(extra=None),
            make_trip(extra=4.5),
            make_trip(extra=29.0),
        ]
    )
    check_keys_df = checks._explode_check_keys(
        layers, "raw_trips", dict(enumerate(THRESHOLD_CHECKS[:8])), False
    )
    assert most_constraints(check_keys_df._jdf.queryExecution().analyzed()) < 50
    failures = [
        result.failures for result in checks.run_checks(layers, THRESHOLD_CHECKS)
    ]
    assert failures == [2] * 5 + [1] * 25 + [0] * 10
