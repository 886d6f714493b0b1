"""The five mart tables derived from the base tables, with key and length constraints enforced."""
