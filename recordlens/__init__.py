"""recordlens: Spark DataFrame analytics for study registries and e-mail archives.

The library turns messy, semi-structured records into answers with plain
DataFrame plans:

* ``recordlens.sources``   reading tables, quoted CSV text and raw files
* ``recordlens.functions`` column expressions (dates, delimited lists, mail headers, words)
* ``recordlens.operators`` reusable DataFrame -> DataFrame operators
  (profiling, top-k, versions, graphs, sketches, sampling, similarity)
* ``recordlens.plans``     the registry and e-mail analyses built from them
* ``recordlens.streaming`` Structured Streaming jobs over landing files

Everything runs as built-in Spark expressions unless a step genuinely needs
per-partition state (a few bounded-memory sketches use ``mapInPandas``).
"""

__version__ = "0.1.0"
