from postlake.session import ROCKSDB_PROVIDER, apply_conf, scale_conf


def test_partitions_follow_input_size():
    tb = 1024**4
    conf = scale_conf(100 * tb, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * tb // (128 * 1024**2)
    assert scale_conf(10, cores=8)["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.streaming.stateStore.providerClass"] == ROCKSDB_PROVIDER


def test_apply_conf_sets_every_entry():
    seen = {}

    class Builder:
        def config(self, key, value):
            seen[key] = value
            return self

    apply_conf(Builder(), {"a": "1", "b": "2"})
    assert seen == {"a": "1", "b": "2"}
