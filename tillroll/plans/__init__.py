"""The refresh jobs and one entry point per query, each a function of
(spark, data_dir), with reference SQL beside them."""
