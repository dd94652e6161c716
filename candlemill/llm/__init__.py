"""Text corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- A *word* is a run of characters other than ASCII whitespace (space, and tab through carriage
  return). Null text is treated as empty, and text is never truncated.
- An operator reads and returns only its documented columns, so extra input columns are ignored
  regardless of their names. Columns listed in ``keep`` are passed through, unless an output
  column has the same name.
- Cross-document operators identify documents as described in ``corpus.with_doc_key``.
  All other operators process every row, including duplicates and rows with a null id.
- Empty input produces an empty result with the usual schema.
"""
