"""Functions that run on executors are sent with the job, so no path needs setting."""

from pyspark import cloudpickle

import retailflow

cloudpickle.register_pickle_by_value(retailflow)
