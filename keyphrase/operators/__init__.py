"""DataFrame operators of the key-phrase pipeline and its reports."""
