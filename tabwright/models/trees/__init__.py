"""Distributed decision tree training, shared by the forests and the boosted rankers.

MLlib's trees do not support custom losses, random thresholds, depths above 30 or resampling of rows
that were aggregated into counts. This design follows PLANET (Panda et al. 2009): see ``growth``.
"""
