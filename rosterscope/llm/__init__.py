"""Preparation of large text and vector collections for language-model training.

* ``token_counts`` -- exact token totals and quantiles for every context length.
* ``packing``      -- packs token sequences into training sequences of a fixed size.
* ``token_files``  -- token ids in directly addressable files.
* ``exact_search`` -- exact nearest vectors through an M-tree.
* ``curve_search`` -- approximate nearest vectors through Hilbert orderings.
* ``toxicity``     -- a subword classifier of toxic texts.
* ``url_filter``   -- judges URLs by rules and a character n-gram model.
* ``sharding``     -- shards that each match the mixture of sources.
* ``near_copies``  -- groups of near-identical documents by SimHash.
* ``mixing``       -- mixes sources to target weights.

``queries`` applies each of them to the tables of a folder.
"""
