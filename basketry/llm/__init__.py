"""Preparation of text corpora for training language models.

Each module holds one operator over a ``documents`` table (``embeddings`` for
neighbours and centroids, ``conversations`` for their repair) and, at its end,
the ready job of ``(spark, root)`` that applies it to the stored table:

* ``sharding``        -- shards along a Hilbert curve over document metadata
* ``surrogates``      -- personal data replaced by consistent surrogates
* ``toxicity``        -- fuzzy lexicon matching with context windows
* ``neighbours``      -- vantage-point trees per shard
* ``token_files``     -- token sequences and masks in Arrow stream files
* ``exact_dedup``     -- polynomial fingerprints, then chunkwise comparison
* ``near_dedup``      -- BagMinHash signatures, banding and verification
* ``packing``         -- best-fit packing planned on the length histogram
* ``bpe_automaton``   -- byte-pair encoding by a merge automaton
* ``token_lengths``   -- exact length histogram and its suffix sums
* ``conversations``   -- cheapest repair of damaged conversations, every edit audited
* ``centroids``       -- groups of vectors around centroids, with stored dot products
* ``simhash``         -- near copies by fingerprints that differ in few bits
"""
