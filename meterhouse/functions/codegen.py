"""Code generation workarounds that keep very wide projections fast."""


def without_whole_stage_codegen(column: str) -> str:
    """Wrap a column in a no-op expression that excludes its projection from whole-stage codegen.

    Whole-stage codegen fuses adjacent operators into one Java method. Cleaning and hashing all
    21 trip columns pushes that method past the JVM's 8,000-byte JIT compilation limit, so it is
    interpreted and runs about ten times slower. A projection that contains a lambda is generated
    separately, as many small methods, regardless of the session configuration.

    The lambda itself is interpreted, so it is placed in a branch that is almost never taken.
    """
    return f"if(xxhash64({column}) = 0, transform(array({column}), value -> value)[0], {column})"
