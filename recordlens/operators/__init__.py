"""Reusable DataFrame -> DataFrame operators.

* ``quality``    NULL and placeholder profiles, fill, trim, flags, date forms
* ``summaries``  frequencies, descriptive statistics, exact and approximate
                 quantiles (including the bracketing exact grouped quantile)
* ``topk``       global top-k and salted per-group top-k
* ``sampling``   reproducible stratified sampling
* ``graph``      connected components, PageRank, hop-limited reach
* ``sketches``   mergeable Misra-Gries heavy hitters
* ``similarity`` shingles and MinHash LSH near-duplicate pairs
"""
