"""DataFrame transformations that neither read input tables nor publish outputs."""
