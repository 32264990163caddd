"""DataFrame-to-DataFrame operators over the raw shop tables.

Each function takes raw DataFrames (as read by ``shoplens.sources``) and returns
a lazy DataFrame; nothing here triggers a Spark action unless documented.
"""
