"""Ready-made jobs bound to the input tables, one module per table family.

Every job is a function ``(spark, tables_dir) -> DataFrame``; ``tables_dir``
is the folder holding ``{table}.parquet`` inputs.

* ``people``: batches of (name, age) rows, batch aggregates, running totals,
  user folds and combines, layout by key and by batch, recoverable writes.
* ``signups``: arriving names; derived user rows, fan-out, copies, custom
  routing, the ingest clock, per-batch joins and positional merges.
* ``calls``: call records; ingest with quarantine, running and per-batch call
  statistics, caller ranking, approximate distinct callers and quantiles.
* ``text``: text lines; word counts (running, per batch, top-k), tokenizers,
  cleanup, user predicates and expansions, line ingest.
* ``topics``: a three-topic message log; strict payload parsing, area head
  counts (per batch, strict, top, running), sales enrichment, publishing.
* ``requests``: function calls answered from a request table.
* ``counters``: a partitioned counter log and its committed positions;
  replayable and resuming batches, doubling with failure drills, extremes,
  timed flushes, scaling and affixes.

``literals`` holds the literal text the jobs' outputs are defined by.
"""
