"""Reading and writing tables and text files at the edges of a job."""
