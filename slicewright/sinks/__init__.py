"""Writers that commit their output atomically, even across task retries and job reruns."""
