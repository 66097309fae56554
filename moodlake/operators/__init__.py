"""Generic DataFrame operators, independent of the comment data model. All of them handle heavily skewed keys."""
