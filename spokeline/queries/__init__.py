"""Ready-made queries and jobs, each a function of a session and a folder of stored tables.

Jobs that write get a new warehouse in the cluster's shared folder and return what they read back
from it. To maintain a warehouse of your own, call `spokeline.plans` and `spokeline.streaming`.

Most queries have a `.sql` file beside them that states their result in plain DuckDB SQL, with no
thought for speed. It is their executable specification; see `spokeline.queries.specification`.
"""
