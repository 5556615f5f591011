"""Main text extraction for web pages.

See Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features", 2010.
The operator is in `extraction`. It splits pages into flat `blocks` and keeps those that a decision
`tree` classifies as content. The tree is trained on labelled pages such as those in `examples`.
"""
