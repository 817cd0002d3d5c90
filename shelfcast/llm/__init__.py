"""Text corpus preprocessing for language-model training.

Operators take and return DataFrames. Documents have `doc_id` and `text`; pages have `page_id`,
`url` and `html`. Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- a document is identified by its nullable id and its text, so duplicate rows count once in corpus
  statistics and all get the same result;
- other columns are never read, and an output column replaces an input column of the same name;
- empty input produces an empty result with the usual schema.
"""
