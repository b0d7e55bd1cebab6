import json
import os

from tabulon.sources.documents import read_document_stream
from tabulon.streaming import jobs


def test_json_folder_stream_resumes_without_repeats(spark, scratch):
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)

    def drop(name, caja, qty):
        with open(os.path.join(folder, name), "w") as f:
            json.dump({"numero_caja": caja, "compras": [[{"nombre": "pan", "cantidad": qty,
                                                          "precio_unitario": "1.00"}]]}, f)

    drop("a.json", "c1", 2)
    drop("skip.txt", "c9", 100)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first = jobs.product_totals_from_stream(spark, read_document_stream(spark, folder), out, ckpt).collect()
    assert [(r.producto, r.total_quantity) for r in first] == [("pan", 2)]
    drop("b.json", "c2", 3)
    again = jobs.product_totals_from_stream(spark, read_document_stream(spark, folder), out, ckpt).collect()
    assert [(r.producto, r.total_quantity, float(r.total_revenue)) for r in again] == [("pan", 5, 5.0)]
