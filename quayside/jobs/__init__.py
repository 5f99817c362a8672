"""Jobs that read the input tables and keep the stored tables up to date.

Every job takes a session and the folder of the input tables, and returns its result as a DataFrame.
``output_dir`` is the warehouse it writes to; without one it writes to scratch space, as a trial run.
"""
