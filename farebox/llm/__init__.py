"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``tables`` has the functions that apply them to
a folder of corpus tables. The rest of the library does not depend on this
package.
"""
