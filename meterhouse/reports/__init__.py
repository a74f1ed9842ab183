"""Reports over the star schema. Each takes `Layers`, stored or derived, and returns a DataFrame.

Volume metrics include all valid trips; monetary metrics include only trips with a reliable fare.
"""
