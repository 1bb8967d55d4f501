"""Column expressions: loose dates (``dates``), delimited lists and keyword
rules (``lists``), and message headers, addresses and time grains (``mail``)."""
