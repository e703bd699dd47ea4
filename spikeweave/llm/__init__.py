"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: token counts, toxicity, URL filters, benchmark
decontamination, WARC archives, near, line and exact deduplication, subword
encoding, language-model scores, packing, phrase collocations and
fill-in-the-middle texts.  ``jobs`` applies them to whole tables.
Importing the package needs PySpark and NumPy; nothing else here depends on it.
"""
