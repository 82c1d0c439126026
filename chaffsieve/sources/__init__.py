"""Readers and writers: JSON messages, text lines, numeric points, LIBSVM and the keyed store."""
