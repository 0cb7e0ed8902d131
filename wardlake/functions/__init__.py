"""Column expressions for cleaning raw values. All run in the JVM, without Python workers.

The scalar functions take a column name and are built as SQL strings. They are applied to every
column of every source, and a SQL string needs one Py4J call, whereas building the same expression
tree from ``Column`` operators needs hundreds.
"""
