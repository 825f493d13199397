"""Prepare a text corpus for language model training: filtering, scanning, scoring, tokenising and packing.

`vector_codes` and `whitening` take a DataFrame with `vec_id` and `embedding`. Every other operator takes one with
`doc_id` and `text`, and unless its docstring says otherwise:

- Null text is treated as empty, and long text is never truncated.
- `doc_id` is only passed through, so it may be null or duplicated. Duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored, whatever their names. Operators that filter or rewrite documents preserve them unchanged.
"""
