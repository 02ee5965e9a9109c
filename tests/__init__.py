import os

# Spark already uses every core, so extra NumPy threads would only cause contention.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
